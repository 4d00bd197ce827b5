import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetbeat.llm.exact_copies import group_copies


def expected(rows):
    """The same result from a plain dictionary of texts."""
    body = lambda text: "".join(c for c in text or "" if c not in " \t\n\v\f\r")
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(body(text), []).append((-len(text or ""), doc_id is None, doc_id))
    result = []
    for doc_id, text in rows:
        group = groups[body(text)]
        keep = min((g for g in group if g[2] is not None), default=(0, True, None))[2]
        result.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(body(text).encode()).hexdigest()))
    return sorted(result, key=str)


def made_up_rows(rng):
    bodies = ["same text", "Same text", "☃ snow", "", "a" * 5000, "é", "é", "x y", "xy"]
    rows = [(i, "".join(c + rng.choice(["", "", " ", "\n", "\t\v"]) for c in rng.choice(bodies))) for i in range(400)]
    return rows + [(-5, "same text"), (2 ** 63 - 1, "é"), (-2 ** 63, "é"), (401, None), (7, rows[7][1])]


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")], ids=["sha256", "clashing"])
def test_groups_equal_a_dictionary(spark, digest):
    rows = made_up_rows(random.Random(5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = [tuple(r) for r in (group_copies(docs, digest) if digest else group_copies(docs)).collect()]
    want = expected(rows)
    if digest:  # the digest column then holds something else
        got, want = ([r[:4] for r in rs] for rs in (got, want))
    assert sorted(got, key=str) == want


def test_odd_input(spark, odd_documents):
    got = group_copies(odd_documents).collect()
    assert len(got) == odd_documents.count()
    empty = [r for r in got if r.doc_id in (0, 1, 2)]  # NULL, empty and white space only
    assert [(r.keep_id, r.group_size, r.kept) for r in sorted(empty, key=lambda r: r.doc_id)] == [
        (2, 3, False), (2, 3, False), (2, 3, True)]
    assert [(r.keep_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert group_copies(odd_documents.limit(0)).collect() == []


def test_whole_texts_are_hashed_not_sorted(spark, documents, capsys):
    from fleetbeat.llm import exact_copies

    texts = documents(["a", "b"]).selectExpr("doc_id", "text as body", "text as digest", "1 as n_points")
    exact_copies._groups(texts).explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and plan.count("HashAggregate") == 4 and "Python" not in plan
