"""Finds stretches of text in which the same few words repeat over and over.

A run is a stretch of words with a period: every word equals the one ``period`` places
further on. Runs are found without trying every start. Any run of period ``p`` that repeats
often enough covers a point of a grid whose steps are ``2 p`` words, so it is enough to ask,
at each grid point ``i``, how far the text goes on alike from ``i`` and from ``i + p``, in
both directions. Over all periods that makes about ``n log n`` questions for ``n`` words.

:class:`CommonPrefixes` answers each of them in constant time. Of every seven suffixes it
sorts three, chosen so that any two positions are at the same short distance from a sorted
suffix each: a few words are compared directly, the rest is a range minimum over the lengths
that neighbouring sorted suffixes share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.texts import describe_texts

# Residues of 7 whose differences give every residue.
SPAN, COVER = 7, (0, 1, 3)
# Grid points looked at together.
POINTS_AT_ONCE = 1 << 20
# A run repeats its period at least this often, and has at least this many words.
MIN_REPEATS, MIN_WORDS = 4, 6

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


class CommonPrefixes:
    """How many words follow alike after two positions of a sequence of word numbers.

    The sequence must end in a number that occurs nowhere else in it.
    """

    def __init__(self, words: np.ndarray):
        blocks = len(words) // SPAN + 2
        tail = words.max() + 1 + np.arange(blocks * SPAN + 2 * SPAN - len(words))
        self.words = np.concatenate([words, tail]).astype(np.int64)
        self.blocks = blocks
        self.residue_row = np.full(SPAN, -1)
        self.residue_row[list(COVER)] = np.arange(len(COVER))
        sampled = np.isin((np.arange(SPAN)[:, None] + np.arange(SPAN)) % SPAN, COVER)
        # For two residues: the least distance after which both positions are sampled.
        self.distance = (sampled[:, None, :] & sampled[None, :, :]).argmax(2)
        self._sort_sampled()

    def _sort_sampled(self) -> None:
        starts = (np.array(COVER)[:, None] + SPAN * np.arange(self.blocks)).ravel()
        by_length = [_rank([self.words[starts + t] for t in range(SPAN)])]
        step = 1
        while by_length[-1].max() + 1 < len(starts):  # until every suffix has its own place
            last = by_length[-1].reshape(len(COVER), self.blocks)
            after = np.zeros_like(last)
            after[:, :-step] = last[:, step:] + 1
            by_length.append(_rank([last.ravel(), after.ravel()]))
            step *= 2
        self.place = by_length.pop()
        order = np.argsort(self.place)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for level in range(len(by_length) - 1, -1, -1):
            equal = (by_length[level][a] == by_length[level][b]) * (1 << level)
            a, b, shared = a + equal, b + equal, shared + SPAN * equal
        shared += self._compare(starts[a], starts[b], np.full(len(a), SPAN))
        self.minima = [shared]
        width = 1
        while 2 * width <= len(shared):
            self.minima.append(np.minimum(self.minima[-1][:-width], self.minima[-1][width:]))
            width *= 2

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        same = np.zeros(len(i), np.int64)
        for t in range(SPAN):
            same += (same == t) & (t < most) & (self.words[i + t] == self.words[j + t])
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and ``j`` on; the two must differ."""
        gap = self.distance[i % SPAN, j % SPAN]
        found = self._compare(i, j, gap)
        open_ = np.flatnonzero(found == gap)
        i, j = i[open_] + gap[open_], j[open_] + gap[open_]
        a, b = (self.place[self.residue_row[x % SPAN] * self.blocks + x // SPAN] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.minima[k]
            found[open_[at]] += np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return found


def _rank(columns: list[np.ndarray]) -> np.ndarray:
    """Places of rows in lexicographic order from 0; equal rows share one."""
    # Several small numbers are packed into one, which saves sorting passes.
    bits = max(int(c.max()) for c in columns).bit_length() or 1
    per = max(1, 63 // bits)
    keys = []
    for at in range(0, len(columns), per):
        key = columns[at].astype(np.int64)
        for column in columns[at + 1:at + per]:
            key = (key << bits) | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _grid(sizes: np.ndarray, offsets: np.ndarray):
    """Grid points and periods of texts with ``sizes`` words from ``offsets`` on, a bounded
    number at a time."""
    periods = sizes // MIN_REPEATS
    total = np.cumsum(periods)
    first = 0
    while first < total[-1]:
        rows = np.arange(first, min(first + POINTS_AT_ONCE, total[-1]))
        text = np.searchsorted(total, rows, side="right")
        period = rows - (total[text] - periods[text]) + 1
        points = (sizes[text] - period - 3) // (2 * period) + 1  # as far as _candidates can compare
        ends = np.cumsum(points)
        rows_taken = max(1, int(np.searchsorted(ends, POINTS_AT_ONCE, side="right")))
        text, period, points = text[:rows_taken], period[:rows_taken], points[:rows_taken]
        number = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
        period = np.repeat(period, points)
        yield offsets[np.repeat(text, points)] + 2 * period * number, period
        first += rows_taken


def _candidates(words: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points at which three words in a row equal those one period on."""
    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if (sizes >= MIN_WORDS).any():
        for at, period in _grid(np.where(sizes >= MIN_WORDS, sizes, 0), offsets):
            for t in range(3):
                same = words[at + t] == words[at + t + period]
                at, period = at[same], period[same]
            kept.append((at, period))
    return np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])


def word_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, an array of ``start, length, period`` rows ordered by
    start and period: all runs that neither neighbouring word extends."""
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros((0, 3), np.int64)
    flat = pa.array([w for t in texts for w in t], pa.binary())
    numbers = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) if len(flat) else none[:, 0]
    offsets = np.cumsum(sizes) - sizes
    at, period = _candidates(numbers, sizes, offsets)
    if not len(at):
        return [none] * len(texts)
    # Only texts with a candidate are sorted, each between two words that occur nowhere else.
    owner = np.searchsorted(offsets + sizes, at, side="right")
    chosen = np.unique(owner)
    fence = numbers.max() + 1
    parts = [np.array([fence])]
    for k, text in enumerate(chosen):
        parts += [numbers[offsets[text]:offsets[text] + sizes[text]], np.array([fence + k + 1])]
    words = np.concatenate(parts)
    starts = np.cumsum(sizes[chosen] + 1) - sizes[chosen]
    slot = np.searchsorted(chosen, owner)
    at = at - offsets[owner] + starts[slot]
    ahead, behind = CommonPrefixes(words), CommonPrefixes(words[::-1])
    last = len(words) - 1
    begin = at - behind(last - (at - 1), last - (at + period - 1))
    length = at + period + ahead(at, at + period) - begin
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    found = np.stack([slot, begin - starts[slot], length, period], 1)[long]
    found = found[np.lexsort(found.T[::-1])]
    # A multiple of a run's period is a period of the same stretch: the smallest one counts.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    found = found[first]
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    runs = [none] * len(texts)
    for k, rows in zip(chosen, np.split(found[:, 1:], np.searchsorted(found[:, 0], np.arange(1, len(chosen))))):
        runs[k] = rows
    return runs


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, with only the first period of each run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _describe(texts: list[bytes]):
    words = [t.split() for t in texts]
    runs = word_runs(words)
    return ([[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in runs],
            [without_repeats(w, r).decode("utf-8") for w, r in zip(words, runs)])


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (``start, length, period`` in words, by start and period) and
    ``collapsed``, the text with each run cut to its first period, for every document.

    A run repeats its smallest period at least four times and has at least six words. NULL and
    empty texts have no runs and an empty ``collapsed``. Rows are judged one by one: repeated
    rows and NULL ids come back as they are, and other columns do not matter.
    """
    return describe_texts(docs, ["doc_id"], [("runs", RUNS), ("collapsed", T.StringType())], _describe)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the longest one (the first of equals; NULLs if
    there is none), how often it repeats in thousandths, and SHA-256 digests of the list of
    runs and of the collapsed text, to compare versions of a corpus by."""
    longest = F.expr("try_element_at(array_sort(runs, (a, b) -> int(sign(if(a.length = b.length, "
                     "if(a.start = b.start, a.period - b.period, a.start - b.start), b.length - a.length)))), 1)")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    *[F.col(f"longest.{n}").alias(n) for n in ("start", "length", "period")],
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
