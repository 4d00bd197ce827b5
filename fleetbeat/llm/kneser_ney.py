"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Counting runs in Spark: tasks count what they read, sort it and send it, packed as arrays,
to the shard that owns the keys; shards merge and write their part of the model as sorted
arrays to the shared checkpoint folder. Pairs are dealt by both their words, so the
successors of a frequent word are spread over all shards. Scoring tasks map those files into memory and
look up the tokens of many texts at once, so a worker holds only the pages it touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fleetbeat.llm.shared_arrays import open_array, save_array
from fleetbeat.llm.texts import describe_texts, text_slices
from fleetbeat.session import scratch_path
from fleetbeat.sources.shipping import ship_package

# Tokens that a task counts before it sends them on.
BATCH_TOKENS = 4 << 20
# Text for each shard of the model, so that one fits in a task whatever the size of the corpus.
SHARD_BYTES = 64 << 20
END = xxh64_intdigest(b"")
PACKED = "shard int, keys binary, counts binary"
PAIR_MIXER = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (lower-cased words, then an end token for each text), and the
    number of tokens of each text."""
    split = [t.lower().split() for t in texts]
    counts = np.array([len(w) + 1 for w in split], np.int64)
    hashes = np.full(counts.sum(), END, np.uint64)
    is_word = np.ones(len(hashes), bool)
    is_word[np.cumsum(counts) - 1] = False
    hashes[is_word] = np.fromiter((xxh64_intdigest(w) for own in split for w in own), np.uint64, int(is_word.sum()))
    return hashes, counts


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


def packed_rows(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts, cut at ``bounds``: a row for each shard that gets any."""
    cuts = np.concatenate(([0], np.searchsorted(keys, bounds[1:]), [len(keys)]))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()),
                                       pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
                                       pa.array([counts[cuts[i]:cuts[i + 1]].astype(np.uint32).tobytes() for i in full],
                                                pa.binary())], names=["shard", "keys", "counts"])


def merge_lists(rows: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard of packed rows, its distinct keys and the sums of their counts. Lists are merged
    as they come, so that memory follows the distinct keys and not the number of lists."""
    keys, counts, held, size, shard = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, -1
    for batch in rows:
        for number, own, n in zip(*(batch.column(c) for c in ("shard", "keys", "counts"))):
            shard = number.as_py()
            held.append((np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.uint32)))
            size += len(held[-1][0])
            if size > max(len(keys), BATCH_TOKENS):
                keys, counts = merged(*map(np.concatenate, zip((keys, counts), *held)))
                held, size = [], 0
    return shard, *merged(*map(np.concatenate, zip((keys, counts), *held)))


def by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard number that occurs, and the places where it does, in order."""
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(part):
            yield int(shard[part[0]]), part


def pair_shards(pairs: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each pair, by a hash of both words."""
    return (((pairs * PAIR_MIXER) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def sorted_lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` is in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Vocabulary:
    """Numbers for the words seen in training, in the order of their hashes. Number
    ``size`` stands for any other word and ``size + 1`` for the beginning of a text."""

    def __init__(self, folder: str, sizes: list[int], tokens: int):
        self.folder, self.tokens = folder, tokens
        self.starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        self.size = int(self.starts[-1])
        if self.size >= (1 << 32) - 2:
            raise ValueError("the vocabulary has more words than 32-bit numbers")

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("hashes", "counts")}

    @cached_property
    def hashes(self) -> list[np.ndarray]:
        return [open_array(self.folder, f"words-{i}", np.uint64) for i in range(len(self.starts) - 1)]

    @cached_property
    def counts(self) -> list[np.ndarray]:
        return [open_array(self.folder, f"word-counts-{i}", np.int64) for i in range(len(self.starts) - 1)]

    def bounds(self) -> np.ndarray:
        return hash_bounds(len(self.starts) - 1)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number, and its count in training (0 for unknown words)."""
        own, back = np.unique(hashes, return_inverse=True)
        cuts = np.concatenate(([0], np.searchsorted(own, self.bounds()[1:]), [len(own)]))
        ids, counts = np.full(len(own), self.size, np.uint64), np.zeros(len(own), np.int64)
        for i in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[i], cuts[i + 1])
            at, known = sorted_lookup(self.hashes[i], own[part])
            ids[part] = np.where(known, self.starts[i] + at, self.size)
            if known.any():
                counts[part] = np.where(known, self.counts[i][at], 0)
        return ids[back], counts[back]

    def pairs(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``previous token << 32 | token`` for every token, and the tokens' counts."""
        ids, counts = self.number(hashes)
        before = np.concatenate(([0], ids[:-1])).astype(np.uint64)
        before[np.concatenate(([0], np.cumsum(lengths)[:-1]))] = self.size + 1
        return before << np.uint64(32) | ids, counts


def hash_bounds(shards: int) -> np.ndarray:
    return np.array([(i << 64) // shards for i in range(shards)], np.uint64)


def batched_tokens(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, tokens = [], 0
    for _, texts in text_slices(batches):
        held.append(token_hashes(texts))
        tokens += len(held[-1][0])
        if tokens >= BATCH_TOKENS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, tokens = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def count_words(docs: DataFrame, folder: str, shards: int) -> Vocabulary:
    bounds = hash_bounds(shards)

    def count(batches):
        for hashes, _ in batched_tokens(batches):
            yield packed_rows(*merged(hashes, np.ones(len(hashes), np.uint32)), bounds)

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = merge_lists(rows)
        save_array(folder, f"words-{shard}", keys)
        save_array(folder, f"word-counts-{shard}", counts)
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())]})

    made = {r["shard"]: r for r in docs.select("text").mapInArrow(count, PACKED).groupBy("shard")
            .applyInArrow(write, "shard int, words long, tokens long").collect()}  # a row for each shard
    return Vocabulary(folder, [made[i]["words"] if i in made else 0 for i in range(shards)],
                      sum(r["tokens"] for r in made.values()))


def discounts(times: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many keys
    occur 1, 2, 3 and 4 times. Where those are too few to tell, a half to one and a half."""
    n1, n2, n3, n4 = (float(x) for x in times)
    usual = np.array([0.0, 0.5, 1.0, 1.5])
    if not (n1 and n2 and n3):
        return usual
    y = n1 / (n1 + 2 * n2)
    own = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.where((own > 0) & (own < [1, 1, 2, 3]), own, usual)


def times_seen(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


class BigramModel:
    """Log-probabilities from the arrays that :func:`train_bigrams` wrote."""

    def __init__(self, words: Vocabulary, pair_times: np.ndarray, word_times: np.ndarray, distinct_pairs: int,
                 groups: np.ndarray):
        self.words, self.distinct_pairs = words, distinct_pairs
        self.pair_discounts, self.word_discounts = discounts(pair_times), discounts(word_times)
        # What the discounts on continuation counts free, spread evenly over all words.
        self.spare = float((self.word_discounts[1:] * groups).sum()) / max(distinct_pairs, 1)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "shards"}

    @cached_property
    def shards(self) -> list[tuple[np.ndarray, ...]]:
        kinds = (("pairs", np.uint64), ("pair-counts", np.uint32), ("totals", np.int64), ("successors", np.uint32),
                 ("continuations", np.uint32))
        return [tuple(open_array(self.words.folder, f"{name}-{i}", kind) for name, kind in kinds)
                for i in range(len(self.words.starts) - 1)]

    def log10(self, pairs: np.ndarray) -> np.ndarray:
        own, back = np.unique(pairs, return_inverse=True)
        before, word = (own >> np.uint64(32)).astype(np.int64), (own & np.uint64(0xFFFFFFFF)).astype(np.int64)
        bounds = id_bounds(self.words.size, len(self.shards))
        count, context, continued = np.zeros(len(own), np.int64), np.zeros((len(own), 4)), np.zeros(len(own), np.int64)
        for i, part in by_shard(pair_shards(own, len(self.shards))):
            keys, counts, *_ = self.shards[i]
            at, known = sorted_lookup(keys, own[part])
            count[part[known]] = counts[at[known]]
        for i, part in by_shard(np.searchsorted(bounds, before, side="right") - 1):
            _, _, totals, successors, _ = self.shards[i]
            if len(totals):
                place = before[part] - bounds[i]
                context[part, 0], context[part, 1:] = totals[place], successors.reshape(-1, 3)[place]
        for i, part in by_shard(np.searchsorted(bounds, word, side="right") - 1):
            if len(continuations := self.shards[i][4]):
                continued[part] = continuations[word[part] - bounds[i]]
        size = self.words.size + 1  # one more for words not seen in training
        single = (np.maximum(continued - self.word_discounts[np.minimum(continued, 3)], 0) / max(self.distinct_pairs, 1)
                  + (self.spare if self.distinct_pairs else 1.0) / size)
        seen = np.maximum(context[:, 0], 1)
        freed = np.where(context[:, 0] > 0, context[:, 1:] @ self.pair_discounts[1:] / seen, 1.0)
        p = np.maximum(count - self.pair_discounts[np.minimum(count, 3)], 0) / seen + freed * single
        return np.log10(p)[back]


def id_bounds(size: int, shards: int) -> np.ndarray:
    """First token number of each shard; the last one also has the two special numbers."""
    return np.array([i * (size + 2) // shards for i in range(shards)], np.int64)


def train_bigrams(docs: DataFrame, shards: int | None = None) -> BigramModel:
    """Counts the texts of ``docs`` into a model in the session's checkpoint folder. Each of the
    ``shards`` is merged by one task. Unless given, there is one for every :data:`SHARD_BYTES` of
    text, and at least as many as the session has shuffle partitions."""
    spark = docs.sparkSession
    ship_package(spark)
    if not shards:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    folder = scratch_path(spark, "bigrams")
    words = count_words(docs, folder, shards)
    bounds = id_bounds(words.size, shards)
    ends = np.append(bounds[1:], words.size + 2)

    def count(batches):
        for hashes, lengths in batched_tokens(batches):
            pairs = words.pairs(hashes, lengths)[0]
            keys, counts = merged(pairs, np.ones(len(pairs), np.uint32))
            dealt = list(by_shard(pair_shards(keys, shards)))
            yield pa.record_batch({"shard": pa.array([i for i, _ in dealt], pa.int32()),
                                   "keys": pa.array([keys[part].tobytes() for _, part in dealt], pa.binary()),
                                   "counts": pa.array([counts[part].astype(np.uint32).tobytes() for _, part in dealt],
                                                      pa.binary())})

    def write_pairs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One shard's pairs. Passes on what they add to the sums of each word: 0 the words it
        follows; 1 to 3 its successors seen once, twice and more often; 4 and 5 (low and
        high half) how much its successors' total count exceeds those, taken as 1, 2 and 3."""
        shard, keys, counts = merge_lists(rows)
        save_array(folder, f"pairs-{shard}", keys)
        save_array(folder, f"pair-counts-{shard}", np.minimum(counts, (1 << 32) - 1).astype(np.uint32))
        before, first = np.unique((keys >> np.uint64(32)).astype(np.uint32), return_index=True)
        excess = np.add.reduceat(counts - np.minimum(counts, 3), first)
        sums = [np.unique(keys.astype(np.uint32), return_counts=True),
                *[(before, np.add.reduceat((np.minimum(counts, 3) == n).astype(np.int64), first)) for n in (1, 2, 3)],
                (before, excess & 0xFFFFFFFF), (before, excess >> 32)]
        for kind, (ids, n) in enumerate(sums):
            packed = packed_rows(ids[n > 0], n[n > 0], bounds.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([*packed.columns, pa.array([kind] * len(packed), pa.int32())], names=names)
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([b""], pa.binary()),
                                          pa.array([times_seen(counts).astype(np.int64).tobytes()], pa.binary()),
                                          pa.array([0], pa.int32())], names=names)

    def write_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the sums of one range of words."""
        sums = None
        for batch in rows:
            shard = batch.column("shard")[0].as_py()
            if shard < 0:
                yield pa.record_batch({"kind": ["pairs"] * len(batch), "times": batch.column("counts"),
                                       "keys": pa.array([0] * len(batch))})
                continue
            if sums is None:
                sums = np.zeros((6, int(ends[shard] - bounds[shard])), np.int64)
            for ids, n, kind in zip(*(batch.column(c) for c in ("keys", "counts", "kind"))):
                place = np.frombuffer(ids.as_buffer(), np.uint32).astype(np.int64) - bounds[shard]
                sums[kind.as_py(), place] += np.frombuffer(n.as_buffer(), np.uint32)
        if sums is None:
            return
        save_array(folder, f"continuations-{shard}", sums[0].astype(np.uint32))
        save_array(folder, f"successors-{shard}", sums[1:4].T.astype(np.uint32))
        save_array(folder, f"totals-{shard}", np.array([1, 2, 3, 1, 1 << 32]) @ sums[1:])
        counts = sums[0][sums[0] > 0]
        groups = np.bincount(np.minimum(counts, 3), minlength=4)[1:]
        yield pa.record_batch({"kind": ["words"], "times": pa.array([np.concatenate((times_seen(counts), groups)).astype(np.int64)
                                                                     .tobytes()], pa.binary()), "keys": [int(counts.sum())]})

    names = ["shard", "keys", "counts", "kind"]
    summaries = (docs.select("text").mapInArrow(count, PACKED).groupBy("shard").applyInArrow(write_pairs, PACKED + ", kind int")
                 .groupBy("shard").applyInArrow(write_words, "kind string, times binary, keys long")
                 .collect())  # two short rows for each shard
    total = lambda kind, n: sum((np.frombuffer(r["times"], np.int64) for r in summaries if r["kind"] == kind),
                                np.zeros(n, np.int64))
    single = total("words", 7)
    return BigramModel(words, total("pairs", 4), single[:4], sum(r["keys"] for r in summaries), single[4:])


def score_texts(docs: DataFrame, held_out: Column, shards: int | None = None) -> DataFrame:
    """Trains on the documents for which ``held_out`` is false and scores all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end token), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one unigrams), ``score`` (log10 probability under the bigram model) and
    ``perplexity`` (per token, of the bigram model).

    NULL and empty texts are just an end token. Repeated rows count and are scored as often
    as they occur. Without training documents every token is equally unlikely.
    """
    flagged = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = train_bigrams(flagged.where(~F.col("held_out")), shards)
    words = model.words

    def describe(texts):
        hashes, lengths = token_hashes(texts)
        pairs, counts = words.pairs(hashes, lengths)
        starts = np.cumsum(lengths) - lengths
        base = np.add.reduceat(np.log10((counts + 1) / (words.tokens + words.size + 1)), starts)
        score = np.add.reduceat(model.log10(pairs), starts)
        return [lengths, np.add.reduceat((counts > 0).astype(np.int64), starts), np.full(len(texts), words.tokens),
                base, score, 10 ** (-score / lengths)]

    return describe_texts(flagged, ["doc_id", "held_out"],
                          [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()),
                           ("base_score", T.DoubleType()), ("score", T.DoubleType()), ("perplexity", T.DoubleType())],
                          describe)
