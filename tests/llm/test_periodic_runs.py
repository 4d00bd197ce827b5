import hashlib
import random

import numpy as np

from fleetbeat.llm import periodic_runs as pr


def brute_runs(words):
    found = {}
    n = len(words)
    for p in range(n // 4, 0, -1):
        i = 0
        while i + p < n:
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found[i, j + p - i] = p
            i = j
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up_texts(rng, count):
    for _ in range(count):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 7)[:rng.randrange(1, 7 * len(unit))]
        yield [w.encode() for w in words]


def test_runs_equal_brute_force():
    texts = list(made_up_texts(random.Random(3), 1500))
    for text, got in zip(texts, pr.word_runs(texts)):
        assert [tuple(r) for r in got.tolist()] == brute_runs(text), text


def test_few_grid_points_at_a_time(monkeypatch):
    monkeypatch.setattr(pr, "POINTS_AT_ONCE", 7)
    texts = list(made_up_texts(random.Random(4), 60))
    for text, got in zip(texts, pr.word_runs(texts)):
        assert [tuple(r) for r in got.tolist()] == brute_runs(text)


def test_common_prefixes_equal_direct_comparison():
    rng = np.random.default_rng(1)
    words = np.concatenate([rng.integers(0, 2, 90), np.tile([0, 1, 1], 20), [9]])
    i, j = np.triu_indices(len(words), 1)
    got = pr.CommonPrefixes(words)(i, j)
    want = [next(t for t in range(len(words)) if words[a + t] != words[b + t] or b + t == len(words) - 1) for a, b in zip(i, j)]
    assert got.tolist() == want


def test_summary_and_odd_input(spark, documents, odd_documents):
    got = {r.doc_id: r for r in pr.summarise_runs(documents(["x a b a b a\tb a b y", "one two three", None, "z " * 9])).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[0]) == (0, 1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y"))
    assert tuple(got[1])[1:6] == (0, None, None, None, None) and got[1].collapsed_sha256 == sha("one two three")
    assert got[2].runs_sha256 == got[2].collapsed_sha256 == sha("")
    assert (got[3].length, got[3].period, got[3].collapsed_sha256) == (9, 1, sha("z"))
    rows = pr.summarise_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id: r.length for r in rows}[4] == 3000
    assert pr.summarise_runs(odd_documents.limit(0)).collect() == []
