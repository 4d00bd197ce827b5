"""Route and trip metrics over flat reports.

Every report counts, repeats included, so repeated reports weigh the averages.
NULL keys form a group of their own. Distinct counts are exact by default; Spark
plans them with an ``Expand`` whose first aggregation is keyed by (group, value), so a
hot route is spread over many reducers by its vehicle and trip ids before the
final, already-reduced, per-route aggregation.

Speeds follow Spark's double semantics: NaN is larger than every number, so one NaN
speed makes the average and maximum NaN; ``min`` skips it unless all speeds are NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat import schemas

# log2 of the nominal entries of the theta sketches behind the approximate variants.
# A sketch keeps up to 2^14 = 16384 distinct 64-bit hashes exactly, so smaller groups
# are counted exactly (a hash collision among 16384 values has odds near 1e-11);
# above that the relative standard error is 1/sqrt(16384), under 0.8%, so a 5% miss
# is more than six standard errors away.
THETA_LG_ENTRIES = 14


def _speed_aggs() -> list[Column]:
    return [
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
    ]


def route_metrics(flat: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per ``route_id`` (within ``group``): distinct vehicles and trips, speed
    average/max/min over non-NULL speeds, and the last fix time."""
    return flat.groupBy(*group, "route_id").agg(
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        *_speed_aggs(),
        F.max("event_time").alias("last_update"),
    ).select(*group, *schemas.ROUTE_METRICS_COLUMNS)


TRIP_KEYS = {
    "trip_id": "trip_id",
    "route_id": "route_id",
    "start_time": "trip_start_time",
    "start_date": "trip_start_date",
}


def _trip_keyed(flat: DataFrame, group: Sequence[str]) -> DataFrame:
    return flat.select(*group, *[F.col(src).alias(name) for name, src in TRIP_KEYS.items()],
                       "vehicle_id", "speed", "event_time")


def trip_metrics(flat: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per (trip_id, route_id, start_time, start_date): distinct vehicles, speed
    summary, ``gps_points`` = distinct non-NULL fix times, and the last fix time.
    A trip id seen with two start dates gives two rows."""
    keyed = _trip_keyed(flat, group)
    return keyed.groupBy(*group, *TRIP_KEYS).agg(
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        *_speed_aggs(),
        F.count_distinct("event_time").alias("gps_points"),
        F.max("event_time").alias("last_update"),
    ).select(*group, *schemas.TRIP_METRICS_COLUMNS)


def _sketched_count(c: str, dtype: str) -> Column:
    """Distinct non-NULL values of ``c`` from one theta sketch per group.

    The sketch skips empty strings, so strings are hashed behind a constant prefix
    (``''`` stays a value and ``NULL`` stays skipped); timestamps are hashed as epoch
    microseconds.
    """
    if dtype == "string":
        value = F.concat(F.lit("#"), F.col(c))
    elif dtype == "timestamp":
        value = F.unix_micros(c)
    else:
        value = F.col(c)
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, THETA_LG_ENTRIES))


def _sketched_counts(rows: DataFrame, distinct_cols: dict[str, str]) -> list[Column]:
    types = dict(rows.dtypes)
    return [_sketched_count(src, types[src]).alias(out) for out, src in distinct_cols.items()]


def route_metrics_approx(flat: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """:func:`route_metrics` with sketched distinct counts for very large histories.

    One aggregation, no ``Expand`` and no second pass: each map task folds its rows
    into a small theta sketch per route, and reducers merge sketches, so a hot route
    costs one sketch per task rather than its rows. Counts are exact below 16384
    distinct values and within about 1% above; speeds and last update are exact.
    """
    out = flat.groupBy(*group, "route_id").agg(
        *_sketched_counts(flat, {"vehicle_count": "vehicle_id", "trip_count": "trip_id"}),
        *_speed_aggs(),
        F.max("event_time").alias("last_update"))
    return out.select(*group, *schemas.ROUTE_METRICS_COLUMNS)


def trip_metrics_approx(flat: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """:func:`trip_metrics` with sketched vehicle and GPS-point counts (see
    :func:`route_metrics_approx`)."""
    keyed = _trip_keyed(flat, group)
    out = keyed.groupBy(*group, *TRIP_KEYS).agg(
        *_sketched_counts(keyed, {"vehicle_count": "vehicle_id", "gps_points": "event_time"}),
        *_speed_aggs(),
        F.max("event_time").alias("last_update"))
    return out.select(*group, *schemas.TRIP_METRICS_COLUMNS)
