"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fleetbeat.llm.texts import describe_texts, free_name
from fleetbeat.operators.components import connected_components
from fleetbeat.sources.shipping import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TILE = 1024
# Groups of fingerprints beyond this size are divided before they are compared.
GROUP_ROWS = 1 << 14


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """Hash of every run of ``width`` lower-cased words; of the whole text if it has fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxh64_intdigest(joined, HASH_SEED)]
    ends = list(accumulate(len(w) + 1 for w in words))
    return [xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[width - 1:])]


def simhash(texts: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text as uint64: a bit is 1 if over half of the text's shingle
    hashes have it. A text without words has fingerprint 0."""
    counts, hashes = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        own = shingle_hashes(text, width)
        counts[i] = len(own)
        hashes.append(np.array(own, np.uint64))
    h = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    prints = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return prints
    # Eight bits are summed at once, one in each byte of a word; a byte holds up to 255,
    # so texts are summed in blocks of 255 hashes first.
    blocks = -(-counts[full] // 255)
    first = np.concatenate(([0], np.cumsum(counts[full])[:-1]))
    block_of = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    at = np.repeat(first - 255 * block_of, blocks) + 255 * np.arange(blocks.sum())
    for shift in range(8):
        lanes = np.add.reduceat((h >> np.uint64(shift)) & np.uint64(0x0101010101010101), at)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), block_of, axis=0)
        for byte in range(8):
            bit = (2 * ones[:, byte] > counts[full]).astype(np.uint64)
            prints[full] |= bit << np.uint64(8 * byte + shift)
    return prints


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked rows ``a[i], b[i]`` and all rows already joined to them one label."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up


def link_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group and number of set bits: the row that each row is joined
    to, directly or through others, by fingerprints of its group within ``max_bits``.

    Rows are compared exactly, tile against tile. A pair of tiles is skipped if their
    numbers of set bits are further apart than the radius, as no pair can then match.
    """
    ones = np.bitwise_count(prints).astype(np.int16)
    labels = np.arange(len(prints))
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(group)])))
    small = np.repeat(sizes <= 32, sizes)
    a = np.flatnonzero(small)
    for step in range(1, 32):  # all small groups at once, each row with the step-th after it
        a = a[a + step < len(group)]
        a = a[group[a] == group[a + step]]
        if not len(a):
            break
        near = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        merge_labels(labels, near, near + step)
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        own, bits = prints[start:start + size], ones[start:start + size]
        joined = np.arange(size)
        for i in range(0, size, TILE):
            left = own[i:i + TILE, None]
            for j in range(i, size, TILE):
                if bits[j] - bits[min(i + TILE, size) - 1] > max_bits:
                    break
                x, y = np.nonzero(np.bitwise_count(left ^ own[None, j:j + TILE]) <= max_bits)
                merge_labels(joined, x + i, y + j)
        labels[start:start + size] = joined + start
    return labels


def shared_bits(free: list[int], max_bits: int) -> list[int]:
    """Bit masks (as signed 64-bit numbers) over the bit positions ``free``. Fingerprints that
    differ there in at most ``max_bits`` bits agree on all bits of one of the masks."""
    runs = np.array_split(free, max_bits + 2)
    masks = [sum(1 << int(i) for i in np.concatenate(pair)) for pair in combinations(runs, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def candidate_groups(prints: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """``key, ones, node, print``: every fingerprint in each group where it is to be compared."""
    masks = shared_bits(list(range(64)), max_bits)
    finer = [shared_bits([i for i in range(64) if not m >> i & 1], max_bits) for m in masks]
    common = lambda m: F.col("print").bitwiseAND(m)
    rows = prints.select("node", "print", F.posexplode(F.array(*[F.xxhash64(F.lit(i), common(F.lit(m)))
                                                                for i, m in enumerate(masks)])).alias("cut", "key"))
    large = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_rows)
             .select("key", F.lit(True).alias("large")))
    within = F.array(*[F.array(*map(F.lit, own)) for own in finer])[F.col("cut")]
    keys = F.when(F.col("large"), F.transform(within, lambda m: F.xxhash64("key", m, common(m)))).otherwise(F.array("key"))
    return (rows.join(large, "key", "left")
            .select(F.explode(keys).alias("key"), F.bit_count("print").alias("ones"), "node", "print"))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` that join all rows of ``prints`` (``node`` BIGINT, ``print`` BIGINT,
    distinct) whose fingerprints differ in at most ``max_bits`` bits.

    Fingerprints are cut into ``max_bits + 2`` runs of bits. Two that differ in at most
    ``max_bits`` bits agree in two runs or more, so comparing only fingerprints that
    agree in a pair of runs loses no link. A group of over ``group_rows`` is divided once
    more by the same rule over its remaining bits. At two bits that leaves 16 free bits, so
    no task ever compares more than 65,536 fingerprints with each other. Links inside a
    group come out as a tree, never as all pairs.
    """
    ship_package(prints.sparkSession)

    def link(batches):
        held = []

        def joined(parts):
            key, ones, node, own = (np.concatenate(x) for x in zip(*parts))
            labels = link_groups(key, own.view(np.uint64), max_bits)
            tied = labels != np.arange(len(labels))
            return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[labels[tied]])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "ones", "node", "print")]
            last = int(np.searchsorted(cols[0], cols[0][-1]))  # the batch's last group may go on
            if last:
                yield joined([*held, [c[:last] for c in cols]])
                held = []
            elif held and held[-1][0][-1] != cols[0][0]:
                yield joined(held)
                held = []
            held.append([c[last:] for c in cols])
        if held:
            yield joined(held)

    return (candidate_groups(prints, max_bits, group_rows).repartition("key").sortWithinPartitions("key", "ones")
            .mapInArrow(link, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document (``doc_id`` integer).

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at
    most ``max_bits`` bits apart. A NULL text counts as empty; texts without words share
    fingerprint 0. Exact copies meet in one row per fingerprint before anything is
    compared. A row without ``doc_id`` keeps its fingerprint and gets the component of
    the documents it resembles (NULL if it resembles none). Repeated rows stay.
    """
    described = describe_texts(docs, ["doc_id"], [("print", T.LongType())],
                               lambda texts: [simhash(texts, shingle_words).view(np.int64)]).checkpoint()
    unique = (described.where("doc_id is not null").groupBy("print")
              .agg(F.min("doc_id").cast("bigint").alias("node")))
    found = connected_components(close_fingerprints(unique, max_bits))
    groups = (unique.join(found, "node", "left")
              .select("print", F.coalesce("component", "node").alias("component_id")))
    return (described.join(groups, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest
    ``doc_id`` stays, once even if its row is repeated. Rows without ``doc_id`` cannot be
    told apart and all stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    name = free_name(docs, "_first")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    named = docs.join(first, F.col("doc_id") == F.col(name), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
