"""Training documents that contain passages of benchmark items.

Each slice of documents (a shard) gets a suffix array over its words. Every suffix of a
benchmark item is looked up there by binary search, which gives all places where the
item's next words occur verbatim; each place is then followed word by word, through a suffix
array of the benchmark, to find how far the longest match goes. Shards are searched where
they are read: texts are never shuffled.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Sequence
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.shared_arrays import open_array, save_array
from fleetbeat.llm.texts import text_slices
from fleetbeat.session import scratch_path
from fleetbeat.sources.shipping import ship_package

WINDOW_WORDS = 10
# Benchmark text that one search holds in memory; a larger benchmark is searched in parts.
PART_BYTES = 8 << 20
# Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def benchmark_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


class Windows(NamedTuple):
    """The distinct windows of a benchmark part, ready to be searched for."""
    vocabulary: dict[bytes, int]
    words: np.ndarray  # all items' word numbers, each item ended by 0
    at: np.ndarray  # where each window first occurs in `words`
    width: np.ndarray  # its number of words
    items: list[list[str]]  # the items that hold it
    suffixes: np.ndarray  # all places in `words`, in the order of the words from there on
    low: np.ndarray  # the range of `suffixes` that start with each window
    high: np.ndarray
    owner: np.ndarray  # for each of `suffixes`, its item's place in `ids`
    ids: list[str | None]  # all items, sorted; those without an id are last


def suffix_order(words: np.ndarray, longest: int) -> np.ndarray:
    """All places in the order of the ``longest`` words from there on, or more."""
    rank, step = words, 1
    while True:
        later = np.concatenate((rank[step:], np.zeros(min(step, len(rank)), np.int64)))
        order = np.lexsort((later, rank))
        new = np.concatenate(([False], (np.diff(rank[order]) != 0) | (np.diff(later[order]) != 0)))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.cumsum(new) + 1
        step *= 2
        if step >= longest or new[1:].all():
            return order


def narrow(words: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, depth: np.ndarray | int,
           wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each range of ``suffixes`` that goes on with the word ``wanted`` after ``depth`` words."""
    ends = []
    for least in (wanted, wanted + 1):
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            mid = (a + b) >> 1
            at = suffixes[np.minimum(mid, len(suffixes) - 1)] + depth
            right = words[np.minimum(at, len(words) - 1)] < least
            a, b = np.where(open_ & right, mid + 1, a), np.where(open_ & ~right, mid, b)
        ends.append(a)
    return ends[0], ends[1]


def index_windows(items: Sequence[tuple[str | None, str | None]], window: int) -> Windows:
    vocabulary: dict[bytes, int] = {}
    words: list[int] = []
    found: dict[tuple[int, ...], tuple[int, set[str]]] = {}
    items = sorted(items, key=lambda item: (item[0] is None, item[0] or ""))
    lengths = []
    for item_id, text in items:
        own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in benchmark_words((text or "").encode())]
        for i in range(max(1, len(own) - window + 1) if own else 0):
            holders = found.setdefault(tuple(own[i:i + window]), (len(words) + i, set()))[1]
            if item_id is not None:
                holders.add(item_id)
        words += [*own, 0]
        lengths.append(len(own) + 1)
    all_words, at = np.array(words + [0], np.int64), np.array([at for at, _ in found.values()], np.int64)
    width = np.array([len(k) for k in found], np.int64)
    suffixes = suffix_order(all_words, max(lengths, default=1))
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(suffixes))
    for i in range(window):
        on = np.flatnonzero(width > i)
        low[on], high[on] = narrow(all_words, suffixes, low[on], high[on], i, all_words[at[on] + i])
    owner = np.repeat(np.arange(len(lengths) + 1), [*lengths, 1])[suffixes]
    return Windows(vocabulary, all_words, at, width, [sorted(ids) for _, ids in found.values()], suffixes, low, high, owner,
                   [item_id for item_id, _ in items])


def suffix_keys(words: np.ndarray, at: np.ndarray, width: np.ndarray | int, window: int, bits: int,
                fill: int = 0) -> list[np.ndarray]:
    """The first ``window`` words from each place, several to an integer, so that keys
    compare as the word sequences do. Words past ``width`` count as ``fill``."""
    per = 63 // bits
    keys = [np.zeros(len(at), np.int64) for _ in range(-(-window // per))]
    for i in range(window):
        word = np.where(i < width, words[np.minimum(at + i, len(words) - 1)], fill)
        keys[i // per] = (keys[i // per] << bits) | word
    return keys


def search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of all ``wanted`` keys at once in sorted ``keys``: the first place not
    below each, or (``after``) the first place above it."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while (open_ := low < high).any():
        mid = np.minimum((low + high) >> 1, len(keys[0]) - 1)
        below, tied = np.zeros(len(mid), bool), np.ones(len(mid), bool)
        for key, want in zip(keys, wanted):
            own = key[mid]
            below |= tied & (own < want)
            tied &= own == want
        right = below | tied if after else below
        low, high = np.where(open_ & right, mid + 1, low), np.where(open_ & ~right, mid, high)
    return low


def find_windows(texts: list[bytes], known: Windows, window: int = WINDOW_WORDS):
    """Searches one shard. Returns the word count of each text, the shard's hit words (a
    flag for each word, texts separated by one slot), the slot where each text starts, the
    range of benchmark suffixes that hold each occurrence's longest match, and the occurrences
    as ``(text, window number, first word, words of the longest match)`` arrays."""
    split = [benchmark_words(t) for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    starts = np.concatenate(([0], np.cumsum(counts + 1)))
    words = np.zeros(starts[-1] + 1, np.int64)
    for own, at in zip(split, starts):
        words[at:at + len(own)] = np.fromiter(map(known.vocabulary.get, own, repeat(0)), np.int64, len(own))
    hit = np.zeros(len(words), bool)
    none = np.zeros(0, np.int64)
    if not len(known.at):
        return counts, hit, starts, (none, none), (none, none, none, none)
    # How many words from each place on are words of the benchmark: no match goes further.
    gaps = np.flatnonzero(words == 0)
    run = np.repeat(gaps, np.diff(np.concatenate(([-1], gaps)))) - np.arange(len(words))
    places = np.flatnonzero(run >= known.width.min())
    if not len(places):
        return counts, hit, starts, (none, none), (none, none, none, none)
    bits = len(known.vocabulary).bit_length()
    keys = suffix_keys(words, places, run[places], window, bits)
    order = np.lexsort(keys[::-1])
    suffixes, keys = places[order], [k[order] for k in keys]
    low = search(keys, suffix_keys(known.words, known.at, known.width, window, bits), after=False)
    high = search(keys, suffix_keys(known.words, known.at, known.width, window, bits, (1 << bits) - 1), after=True)
    times = high - low
    which = np.repeat(np.arange(len(times)), times)
    at = suffixes[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
    length = known.width[which].copy()
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    hit = np.cumsum(edge[:-1]) > 0
    low, high = known.low[which], known.high[which]
    going = np.arange(len(at))
    while len(going):
        going = going[words[at[going] + length[going]] > 0]
        ours = words[at[going] + length[going]]
        a, b = low[going], high[going]
        on = known.words[known.suffixes[a] + length[going]] == ours
        several = np.flatnonzero(b - a > 1)
        a[several], b[several] = narrow(known.words, known.suffixes, a[several], b[several], length[going[several]], ours[several])
        on[several] = a[several] < b[several]
        going = going[on]
        low[going], high[going] = a[on], b[on]
        length[going] += 1
    text = np.searchsorted(starts, at, side="right") - 1
    return counts, hit, starts, (low, high), (text, which, at - starts[text], length)


def benchmark_parts(benchmark: DataFrame, window: int, part_bytes: int = PART_BYTES) -> list[tuple[str, str]]:
    """Indexes the benchmark's windows in parts of about ``part_bytes`` of text each. Tasks write
    them to the checkpoint folder; only their folder and names are returned."""
    spark = benchmark.sparkSession
    ship_package(spark)
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // part_bytes
    folder = scratch_path(spark, "benchmark")

    def build(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        known = index_windows(list(zip(table.column("item_id").to_pylist(), table.column("text").to_pylist())), window)
        save_array(folder, f"part-{part}", np.frombuffer(pickle.dumps(known), np.uint8))
        return pa.table({"part": [part]})

    # An item without text in each part makes sure that there is one, even of an empty benchmark.
    blank = spark.range(n).select(F.lit(None).cast("string").alias("item_id"), F.lit(None).cast("string").alias("text"),
                                  F.col("id").alias("part"))
    split = rows.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n))).unionByName(blank)
    built = split.groupBy("part").applyInArrow(build, "part long").collect()
    return [(folder, f"part-{part}") for part in sorted(r.part for r in built)]


@lru_cache(maxsize=1)
def open_part(folder: str, name: str) -> Windows:
    """A part of the benchmark. Each worker holds one at a time."""
    return pickle.loads(open_array(folder, name, np.uint8))


def search_parts(docs: DataFrame, parts: list[tuple[str, str]], window: int, columns: list[str], clean_only: bool) -> DataFrame:
    """Searches each shard for every part and describes (or filters) its documents."""
    ship_package(docs.sparkSession)
    kept = T.StructType([docs.schema[c] for c in columns])
    made = T.StructType.fromDDL("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
                                "longest_match long, longest_match_at long, longest_match_item string")

    def run(batches):
        for part, texts in text_slices(batches):
            hit, items, longest = None, [set() for _ in texts], [(0, None, None)] * len(texts)
            for place in parts:
                known = open_part(*place)
                counts, own, starts, (low, high), (text, which, at, length) = find_windows(texts, known, window)
                hit = own if hit is None else hit | own
                for t, w in np.unique(np.stack([text, which], 1), axis=0).tolist():
                    items[t].update(known.items[w])
                order = np.lexsort((at, -length, text))
                first = order[np.concatenate(([True], np.diff(text[order]) > 0))] if len(order) else order
                for i in first:
                    if length[i] > longest[text[i]][0]:
                        longest[text[i]] = (int(length[i]), int(at[i]), known.ids[known.owner[low[i]:high[i]].min()])
            hits = np.add.reduceat(hit.astype(np.int64), starts[:-1])
            if clean_only:
                yield part.filter(pa.array(hits == 0))
                continue
            digests = [hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items]
            found = [counts, hits, [len(i) for i in items], digests, hits > 0, *zip(*longest)]
            types = [pa.int64()] * 3 + [pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in columns]
                                             + [pa.array(v, type=t) for v, t in zip(found, types)],
                                             names=kept.names + made.names)

    if clean_only:
        return docs.mapInArrow(run, docs.schema)
    return docs.select(*columns, "text").mapInArrow(run, T.StructType(kept.fields + made.fields))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with ``benchmark`` (``item_id, text``).

    An item's windows are all its runs of ``window`` words; an item with fewer words, but
    some, is one window. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``n_items`` and ``items_sha256`` (items with a window in the
    document; SHA-256 of their ids in text order, comma-joined), ``contaminated``
    (``n_hit > 0``), and the longest verbatim match: its words, the document word where it
    starts and an item that holds it (NULL without a match).

    NULL and empty texts have no words and match nothing. Repeated documents are each
    described. Items with equal ids count once; an item without id marks words but isn't
    counted. An empty benchmark leaves every document clean.
    """
    return search_parts(docs, benchmark_parts(benchmark, window), window, ["doc_id"], clean_only=False)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with ``benchmark``, with all their columns."""
    return search_parts(docs, benchmark_parts(benchmark, window), window, docs.columns, clean_only=True)
