"""Mixing sources to target weights by copying or dropping whole documents.

Each source gets a target number of words, so each of its documents should be taken
``target / source size`` times on average, a fraction. Pivotal rounding makes the numbers
of copies whole without losing words on the way: two documents with fractional copies
play against each other, one gives words to the other until one of them is whole, and the
odds are such that every document keeps its expected number of copies. The one left over
meets the next. Documents play in blocks spread over the cluster; each block's remainder
goes up a reduction tree until one document per source is left to round.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.llm.texts import count_words, describe_texts, free_name, with_word_count
from fleetbeat.operators.ordering import ordered_row_number

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2
BLOCK_ROWS = 8192
SEED = 20


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, source_size``, a row each).

    Sources in code-point order, NULL last, take ``weights`` in turn and divide ``share``
    of all words by weight. A target stops at ``max_copies`` times its source's size, and
    what is over goes to the other sources by weight, until no target is above its limit.
    """
    placed = ordered_row_number(sizes.select("source", "source_size"), [F.col("source").asc_nulls_last()], "place")
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") - 1) % len(weights)]
    table = placed.select("source", "source_size", weight.alias("weight")).checkpoint()
    limit = F.col("source_size") * float(max_copies)
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > limit if full >= 0 else F.lit(False)
        n, spent, free = table.agg(F.count_if(over), F.sum(F.when(over, limit).otherwise(0.0)),
                                   F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if n == full or not free:
            break
        full, level = n, (total - spent) / free
    return table.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def pivot(size: np.ndarray, copies: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Plays documents in the given order until at most one has fractional copies.

    ``chance`` holds a uniform random number for each document. The words taken,
    ``sum(size * copies)``, stay the same up to rounding errors of floating point.
    """
    out = copies.copy()
    held = -1
    for i in np.flatnonzero(copies != np.floor(copies)).tolist():
        if held < 0:
            held = i
            continue
        base_a, base_b = np.floor(out[held]), np.floor(out[i])
        a, b, u, v = out[held] - base_a, out[i] - base_b, size[held], size[i]
        give, take = min(a * u, (1 - b) * v), min((1 - a) * u, b * v)  # words from a to b, or from b to a
        if chance[i] * (give + take) < take:
            a, b = (0.0 if give == a * u else a - give / u), (1.0 if give == (1 - b) * v else b + give / v)
        else:
            a, b = (1.0 if take == (1 - a) * u else a + take / u), (0.0 if take == b * v else b - take / v)
        out[held], out[i] = base_a + a, base_b + b
        held = next((k for k, x in ((held, a), (i, b)) if 0.0 < x < 1.0), -1)
    return out


def round_blocks(rows: DataFrame, level: int, last: bool) -> DataFrame:
    """Plays the rows of each (source, block) against each other, large documents first,
    so that the one left over tends to be short. ``last`` rounds that one too."""
    def play(block: pa.Table) -> pa.Table:
        size, key = block["size"].to_numpy(), block["key"].to_numpy()
        order = np.lexsort((key, -size))
        copies = pivot(size[order].astype(float), block["copies"].to_numpy()[order], block["chance"].to_numpy()[order])
        if last:
            whole = np.floor(copies)
            copies = whole + (copies - whole >= 0.5)
        block = block.take(order).select(names)
        return block.set_column(names.index("copies"), "copies", pa.array(copies))

    names = rows.columns
    spread = rows.withColumn("chance", F.pmod(F.xxhash64("key", F.lit(SEED + level)), F.lit(1 << 52)) / float(1 << 52))
    return spread.groupBy("source", "block").applyInArrow(play, rows.schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """How often to take each document: ``doc_id, source, size, source_size, target, copies,
    taken`` (``taken = size * copies``: the words that the mix gets from it).

    Targets: see :func:`source_targets`. A source's words taken differ from its target by
    less than its last undecided document. The draw depends only on the documents, so
    reruns agree. A NULL text has size 0; documents without words change nothing and are
    taken as often as their source is on average, rounded. Rows that repeat ``doc_id``,
    source and size are drawn together and get the same number of copies.
    """
    units = (describe_texts(docs, ["doc_id", "source"], [("size", T.LongType())], lambda texts: [count_words(texts)])
             .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("times")).checkpoint())
    per_source = units.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("source_size"),
                                             F.count(F.lit(1)).alias("n"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share, max_copies)
    counted = per_source.select(F.col("source").alias("_source"), "n")
    targets = targets.join(counted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").checkpoint()

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64("doc_id", "size")
    block = F.when(F.col("size") > 0, F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / BLOCK_ROWS))).cast("long")
    names = targets.withColumnRenamed("source", "_source")
    rows = (units.join(names, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", (F.col("size") * F.col("times")).alias("size"), "times", "source_size", "target",
                    F.least(rate, F.lit(float(max_copies))).alias("copies"), "n", key.alias("key"))
            .withColumn("block", block))
    done = [rows.where("size = 0").withColumn("copies", F.round("copies"))]
    rows, level = rows.where("size > 0"), 0
    blocks = 1 + (targets.agg(F.max("n")).first()[0] or 0) // BLOCK_ROWS
    while True:
        played = round_blocks(rows, level, last=blocks <= 1).checkpoint()
        done.append(played.where("copies = floor(copies)"))
        if blocks <= 1:
            break
        rows = played.where("copies <> floor(copies)").withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))
        blocks, level = -(-blocks // BLOCK_ROWS), level + 1
        if blocks == 1:
            rows = rows.withColumn("block", F.lit(0).cast("long"))
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    size = (F.col("size") / F.col("times")).cast("long")
    return (mixed.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .select("doc_id", "source", size.alias("size"), "source_size", "target",
                    F.col("copies").cast("long").alias("copies"), (size * F.col("copies")).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                    max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``: how often
    to train on each. Documents taken no times are left out. A column ``copies`` that the
    documents had before is replaced.

    Documents are matched by id, source and size, NULLs included: repeated rows and rows
    without an id are taken alike. NULL and empty texts have no words and are never taken.
    """
    drawn = (mix_sources(docs, weights, share, max_copies).where("copies > 0")
             .select(F.struct("doc_id", "source", F.col("size").cast("long").alias("size")).alias("_drawn"),
                     F.col("copies").alias("_copies")).distinct())
    sizes = free_name(docs, "_words")
    rows = with_word_count(docs, sizes).select(F.struct(*docs.columns).alias("_doc"), F.struct("doc_id", "source", sizes).alias("_key"))
    same = [F.col(f"_key.{a}").eqNullSafe(F.col(f"_drawn.{b}")) for a, b in (("doc_id", "doc_id"), ("source", "source"), (sizes, "size"))]
    kept = [F.col(f"_doc.`{c}`") for c in docs.columns if c.lower() != "copies"]
    return rows.join(drawn, same).select(*kept, F.col("_copies").alias("copies"))
