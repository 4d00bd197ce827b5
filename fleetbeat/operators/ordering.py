"""Distributed ordering helpers.

Spark's un-partitioned window (``Window.orderBy``) moves every row to one task. These
helpers give the same answers with the work spread over many tasks:

* :func:`ordered_row_number` numbers rows in a global order via range partitioning
  and a per-partition offset table whose size is the partition count.
* :func:`max_before` is a "running maximum of earlier rows" per key (a previous value,
  an as-of lookup), computed inside fixed time buckets plus a carry-in from earlier
  buckets, so one key's long history is split across tasks by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.session import checkpoint_root

DAY_MICROS = 86_400 * 1_000_000


def ordered_row_number(df: DataFrame, order_by: Sequence[Column | str], name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order_by`` order (like
    ``row_number()`` over a global window), without funnelling rows into one task.

    Rows are range-partitioned on the order; each range partition numbers its own
    rows, and a table of per-partition counts (one row per partition, so its size is
    bounded by the partition count and it is safe to broadcast) supplies the offsets.
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # names the checkpoint folder if the session has none yet
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Range bounds are sampled anew whenever the split runs, so it runs once and is kept.
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_offset", "_local"))


def max_before(df: DataFrame, keys: Sequence[str], order_micros: Column | str, value: Column | str,
               out: str, inclusive: bool = False, counts: Column | None = None,
               bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Adds ``out`` = the greatest ``value`` among rows with the same ``keys`` whose
    ``order_micros`` is strictly smaller (or not greater, with ``inclusive``). Only rows
    where ``counts`` holds contribute (all rows by default). NULL when there is none.

    ``value`` may be any orderable type, e.g. a struct for an as-of lookup of the
    newest (time, path) seen so far. Each key's rows are split into buckets of
    ``bucket_micros`` of the order column: a window inside each bucket gives the
    running maximum there, and a small per-bucket table supplies the maximum of all
    earlier buckets.

    ``df`` is worked out once: its rows are kept in the checkpoint folder, where both the
    per-bucket table and the result read them.
    """
    checkpoint_root(df.sparkSession)
    order = F.col(order_micros) if isinstance(order_micros, str) else order_micros
    val = F.col(value) if isinstance(value, str) else value
    order = order.cast("bigint")
    # NULL keys are equal inside a struct, so windows, sums and joins can share one column.
    part = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.floor(order / F.lit(bucket_micros)).alias("bucket"))
    d = df.withColumns({"_ord": order, "_part": part, "_val": val if counts is None else F.when(counts, val)})
    inside = Window.partitionBy("_part").orderBy("_ord").rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_within", F.max("_val").over(inside)).checkpoint()
    earlier = (Window.partitionBy(*[f"_part.k{i}" for i in range(len(keys))]).orderBy("_part.bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = d.groupBy("_part").agg(F.max("_val").alias("_most")).select("_part", F.max("_most").over(earlier).alias("_carry"))
    return d.join(carry, "_part", "left").select(*df.columns, F.greatest("_within", "_carry").alias(out))


def count_overtaken(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Adds ``out`` = how many rows with the same ``keys`` have a smaller ``order`` and a greater
    ``value`` (both BIGINT; equal ones do not count). No two rows may be the same.

    Values are replaced by their ranks. Two ranks compare like the first bit in which they
    differ, so at each bit a running count of ones, among the rows that agree in all higher
    bits, adds up to the answer: ``n log n`` small rows instead of ``n * n`` pairs.
    """
    group = Window.partitionBy(*keys)
    ranked = (df.withColumn("_row", F.struct(*df.columns)).select("_row", *keys, F.col(order).alias("_order"),
                                                                 (F.dense_rank().over(group.orderBy(value)) - 1).alias("_rank"))
              .withColumn("_bits", F.length(F.bin(F.max("_rank").over(group)))))
    each = (ranked.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)))
            .withColumn("_higher", F.expr("shiftright(_rank, _bit + 1)")).withColumn("_one", F.expr("shiftright(_rank, _bit) & 1")))
    earlier = (Window.partitionBy(*keys, "_bit", "_higher").orderBy("_order")
               .rangeBetween(Window.unboundedPreceding, -1))
    counted = each.withColumn("_ones", F.when(F.col("_one") == 0, F.coalesce(F.sum("_one").over(earlier), F.lit(0))))
    return (counted.groupBy("_row").agg(F.coalesce(F.sum("_ones"), F.lit(0)).cast("bigint").alias(out))
            .select("_row.*", out))
