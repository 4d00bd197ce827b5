import random
import re

import numpy as np

from fleetbeat.llm.boosted_trees import train_trees
from fleetbeat.llm.quality_rules import judge_quality, keep_good_documents, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_statistics_equal_brute_force(odd_documents):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b ", "é\n", " # ", "c\t", "\n"], k=rng.randint(0, 150))) for _ in range(80)]
    texts += [r.text for r in odd_documents.collect() if r.text != "word " * 3000]
    s = text_statistics([(t or "").encode() for t in texts])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*[s[n].tolist() for n in names])) == [plain_statistics(t) for t in texts]


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(4)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.4) ^ (rng.random(4000) < 0.1) ^ ((rows[:, 1] > 0.5) & (rows[:, 0] > 0.8))).astype(float)
    trees = train_trees(rows, labels, np.array([1, 0, 0]))
    assert ((trees.probability(rows) > 0.5) == (rows[:, 0] > 0.4)).mean() > 0.85
    for other in rng.random((20, 2)):
        line = np.column_stack([np.linspace(-1, 2, 200), np.tile(other, (200, 1))])
        assert (np.diff(trees.probability(line)) >= -1e-12).all()


def test_junk_goes_and_clean_documents_stay(spark, documents):
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60))
    texts = [plain() if i % 4 else re.sub(" ", " *** ", plain()) for i in range(600)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert kept == {i: i % 4 > 0 for i in range(600)}
    assert {r.doc_id for r in keep_good_documents(docs, labels).collect()} == {i for i, k in kept.items() if k}


def test_odd_documents_without_labels(spark, odd_documents):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = judge_quality(odd_documents, none).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.base_failed and not r.kept for r in rows)  # short, or one word over and over
    assert keep_good_documents(odd_documents, none).schema == odd_documents.schema
    assert judge_quality(odd_documents.limit(0), none).count() == 0
