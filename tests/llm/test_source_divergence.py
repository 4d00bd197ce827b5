import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetbeat.llm import source_divergence as sd


def expected(rows, least=10):
    """The audit by plain loops over all words and sources."""
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or "", source or ""].update(words(text))
        documents[lang or ""].update(set(words(text)))
    result = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pair = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            term = [(-apart(own[s][t], whole[t]), t.encode()) for t in kept if sources[s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:10])):
                result |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return result


def made_up_rows(rng):
    terms = [f"{a}{b}" for a in "abcdefgh" for b in ("", "x", "é", "雪", "Zz")]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["web", "News", "wiki", "", None])
        own = rng.sample(terms, 12) if source == "web" else terms
        rows.append((lang, source, " ".join(rng.choice(own) + rng.choice(["", ",", "1", "\n"]) for _ in range(rng.randrange(25)))))
    return rows + [("fr", "web", "seldom"), ("fr", "wiki", None), ("en", "silent", ""), rows[0], rows[0]]


def test_audit_equals_plain_loops(spark):
    rows = made_up_rows(random.Random(2))
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    assert {tuple(r) for r in sd.audit_sources(docs).collect()} == expected(rows)


def test_small_blocks_and_early_hand_over(spark, monkeypatch):
    rows = made_up_rows(random.Random(3))
    docs = spark.createDataFrame(rows, "lang string, source string, text string").na.fill("")
    count = lambda most: sd.count_terms(docs, most).groupBy("lang", "source", "term").agg(F.sum("n"), F.sum("docs"))
    assert set(count(5).collect()) == set(count(10 ** 6).collect())
    terms = count(10 ** 6).toDF("lang", "source", "term", "n", "docs")
    vocabulary = terms.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
    groups = (terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
              .join(terms.groupBy("lang").agg(F.count_distinct("term").alias("terms")), "lang"))
    distances = lambda cells: {tuple(r) for r in sd.source_distances(vocabulary, groups, cells).collect()}
    assert distances(7) == distances(1 << 22) != set()


@pytest.mark.parametrize("counts, total", [([0, 1, 5 * 10 ** 12], 9 * 10 ** 14), ([3, 4], 7)])
def test_shares_are_exact(counts, total):
    assert sd.shares(np.array(counts), total, 5).tolist() == [1 + 10 ** 9 * (c + 2) // (total + 10) for c in counts]


def test_odd_input(spark, odd_documents):
    rows = [(r.lang, r.source, r.text) for r in odd_documents.collect()]
    assert {tuple(r) for r in sd.audit_sources(odd_documents).collect()} == expected(rows)
    assert sd.audit_sources(odd_documents.limit(0)).collect() == []
