"""Quality rules: fixed limits first, then boosted trees over document statistics.

The trees learn from labelled documents. More symbols, repeated lines, repeated passages
or shouting can only lower a document's chance to stay (monotonic constraints).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.boosted_trees import Trees, train_trees
from fleetbeat.llm.texts import describe_texts, filter_texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PASSAGE_WORDS = 5
# Documents whose probability of good quality is lower than this are rejected.
MIN_PROBABILITY = 0.25
# The trees are fitted on about this many labelled documents at most.
SAMPLE_ROWS = 20_000
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\v\f\r"
CAPITALS, DIGITS, MARKS = bytes(range(65, 91)), b"0123456789", b"!?"
LATER_BYTES = bytes(range(0x80, 0xC0))

# Statistics that the trees read, with the direction in which each may move the verdict.
FEATURES = {"words": 0, "mean word length": 0, "symbols per word": -1, "share of repeated lines": -1,
            "share of words in repeated passages": -1, "share of distinct words": 1, "share of capitals": -1,
            "digits per word": 0, "marks per word": -1, "words per line": 0}


def count_bytes(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def repeated_words(hashes: np.ndarray, text: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Words of each text that lie in a run of ``width`` words found twice or more in it."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(len(counts), np.int64)
    passage = text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(width):
        passage = passage * np.uint64(0x100000001B3) + (hashes[i:i + n] ^ (hashes[i:i + n] >> np.uint64(29)))
    at = np.flatnonzero(text[:n] == text[width - 1:])
    passage = passage[at]
    ordered = np.sort(passage)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(counts), np.int64)
    place = np.minimum(np.searchsorted(twice, passage), len(twice) - 1)
    starts = at[twice[place] == passage]
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[starts] += 1
    edge[starts + width] -= 1
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=len(counts))


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts over each whole text (see :func:`judge_quality`), and the trees' features."""
    split = [t.split() for t in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    text = np.repeat(np.arange(len(texts)), n_words)
    hashes = np.fromiter((hash(w) for own in split for w in own), np.int64, int(n_words.sum())).view(np.uint64)
    distinct = np.array([len(set(w)) for w in split], np.int64)
    lines = np.zeros((len(texts), 2), np.int64)
    for i, t in enumerate(texts):
        own = [line for line in t.split(b"\n") if line.strip()]
        lines[i] = len(own), len(own) - len(set(own))
    count = lambda which: np.array([count_bytes(t, which) for t in texts], np.int64)
    chars = np.array([len(t) for t in texts], np.int64) - count(LATER_BYTES) - count(SPACES)
    symbols, repeated = count(SYMBOLS), repeated_words(hashes, text, n_words, PASSAGE_WORDS)
    words, own_lines, letters = np.maximum(n_words, 1), np.maximum(lines[:, 0], 1), np.maximum(chars, 1)
    features = np.stack([n_words, chars / words, symbols / words, lines[:, 1] / own_lines, repeated / words,
                         distinct / words, count(CAPITALS) / letters, count(DIGITS) / words, count(MARKS) / words,
                         n_words / own_lines], 1)
    return {"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines[:, 1],
            "n_repeat_words": repeated, "features": features}


def fit_quality_trees(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Trees fitted on documents that ``labels`` (``doc_id, quality``) marks 0 or 1: all of
    them, or a sample of about ``sample_rows`` chosen by a hash of ``doc_id``. None unless
    both labels occur."""
    known = labels.where("quality in (0, 1) and doc_id is not null")
    total = known.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / max(total, 1)))
    chosen = known.where(share).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # At most sample_rows ids and labels, give or take the sampling error.
    rows = describe_texts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["quality"],
                          [("features", T.BinaryType())],
                          lambda texts: [[row.tobytes() for row in text_statistics(texts)["features"]]]).collect()
    marks = np.array([r["quality"] for r in rows], float)
    if len(set(marks)) < 2:
        return None
    features = np.frombuffer(b"".join(r["features"] for r in rows)).reshape(len(rows), -1)
    order = np.lexsort(np.column_stack([features, marks]).T)  # the same trees whatever order rows came in
    return train_trees(features[order], marks[order], np.array(list(FEATURES.values())))


def base_failures(s: dict[str, np.ndarray]) -> np.ndarray:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def verdicts(s: dict[str, np.ndarray], trees: Trees | None) -> np.ndarray:
    kept = ~base_failures(s)
    return kept if trees is None else kept & (trees.probability(s["features"]) >= MIN_PROBABILITY)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of each whole text and whether it stays.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier one), ``n_repeat_words``
    (words inside five-word passages found twice or more, the first included),
    ``base_failed`` (fewer than 10 words, or over 20% of them repeated) and ``kept``
    (passes the fixed limits and the trees).

    A NULL text is empty and fails. Without labels of both kinds only the fixed limits
    count. Repeated rows are each judged.
    """
    trees = fit_quality_trees(docs, labels)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def describe(texts):
        s = text_statistics(texts)
        return [*[s[c] for c in counts], base_failures(s), verdicts(s, trees)]

    fields = [*[(c, T.LongType()) for c in counts], ("base_failed", T.BooleanType()), ("kept", T.BooleanType())]
    return describe_texts(docs, ["doc_id"], fields, describe)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    trees = fit_quality_trees(docs, labels)
    return filter_texts(docs, lambda texts: verdicts(text_statistics(texts), trees))
