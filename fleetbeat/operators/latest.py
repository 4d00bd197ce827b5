"""Newest report per vehicle.

Written as ``row_number() = 1`` over a window partitioned by vehicle. Spark plans it
with a group limit on both sides of the shuffle: every map task first keeps only its
newest row per vehicle, so only those survivors are shuffled, and a hot key - all
reports without a vehicle id form one group - never lands whole on one task. (The
plan test in the test suite checks that the limit stays below the shuffle.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat import schemas


def newest_per_key(flat: DataFrame, keys: Sequence[str] = ("vehicle_id",), time_col: str = "event_time",
                   tie_columns: Sequence[str] = schemas.FLAT_COLUMNS,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` (NULL is its own group): the row with the greatest ``time_col``
    (NULL times last); ties go to the smallest ``tie_columns`` in order, NULLs last
    (NaN sorts above every number).

    Returns ``keys``, ``tie_columns`` (plus ``carry``) and ``time_col``.
    """
    keys = list(keys)
    rest = [c for c in carry if c not in tie_columns and c not in keys]
    order = ([F.col(time_col).desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in list(tie_columns) + rest if c not in keys])
    newest_first = Window.partitionBy(*keys).orderBy(*order)
    ranked = flat.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1)
    extra_keys = [k for k in keys if k not in tie_columns]
    return ranked.select(*extra_keys, *tie_columns, *rest, time_col)


def vehicle_latest(flat: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The ``vehicle_latest`` table: newest report per vehicle id, optionally within ``group``
    (for example per feed or per snapshot file). Columns: ``group``, the ten flat
    names, ``last_update``."""
    latest = newest_per_key(flat, keys=list(group) + ["vehicle_id"], time_col="event_time")
    return latest.select(*group, *schemas.FLAT_COLUMNS, F.col("event_time").alias("last_update"))
