"""Approximate route and trip metrics against the exact ones, on rows built here.

The rows mix small groups, a hot group with few distinct values, groups beyond the
sketch's exact range, NULL and empty-string ids, and NULL fix times.
"""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.operators import metrics

EXACT_RANGE = 2 ** metrics.THETA_LG_ENTRIES


@pytest.fixture(scope="module")
def flat(spark):
    n = 160_000
    i = F.col("id")
    route = (F.when(i % 4 == 0, F.lit("big"))        # 40000 rows, 40000 vehicles, 10000 trips
             .when(i % 4 == 1, F.lit("hot"))         # 40000 rows, 7 distinct ids (one '' and NULL)
             .when(i % 4 == 2, F.concat(F.lit("r"), (i % 50).cast("string")))  # 50 small routes
             .when(i % 1000 == 3, F.lit(None))       # NULL route
             .when(i % 1000 == 7, F.lit(""))         # empty route id
             .otherwise(F.lit("edge")))              # 16000 distinct vehicles: top of the exact range
    vehicle = (F.when(i % 4 == 0, F.concat(F.lit("v"), i.cast("string")))
               .when(i % 4 == 1, F.when(i % 7 == 1, F.lit("")).when(i % 7 == 2, F.lit(None))
                     .otherwise(F.concat(F.lit("h"), (i % 7).cast("string"))))
               .when(i % 4 == 2, F.concat(F.lit("s"), (i % 300).cast("string")))
               .otherwise(F.concat(F.lit("e"), (F.floor(i / 4) % 16_000).cast("string"))))
    trip = (F.when(i % 4 == 0, F.concat(F.lit("t"), F.floor(i % 40_000 / 2).cast("string")))
            .when(i % 4 == 1, F.lit("long"))         # one trip with 40000 rows
            .otherwise(F.concat(F.lit("t"), (i % 37).cast("string"))))
    event = (F.when(i % 97 == 5, F.lit(None).cast("timestamp"))
             .when(i % 4 == 1, F.timestamp_seconds(F.lit(1_748_800_000) + i))  # ~39600 distinct times
             .otherwise(F.timestamp_seconds(F.lit(1_748_800_000) + i % 500)))
    rows = spark.range(0, n, numPartitions=7).select(
        route.alias("route_id"), trip.alias("trip_id"),
        F.when(i % 3 == 0, F.lit("08:00:00")).otherwise(F.lit("25:10:00")).alias("trip_start_time"),
        F.lit("20250602").alias("trip_start_date"),
        vehicle.alias("vehicle_id"), F.lit(None).cast("string").alias("license_plate"),
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"),
        F.when(i % 11 == 0, F.lit(None)).otherwise((i % 60).cast("double")).alias("speed"),
        F.lit(None).cast("double").alias("bearing"), event.alias("event_time"))
    return rows.select(*schemas.FLAT_COLUMNS, "event_time").cache()


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("approx,exact,keys,counts", [
    (metrics.route_metrics_approx, metrics.route_metrics, ["route_id"], ["vehicle_count", "trip_count"]),
    (metrics.trip_metrics_approx, metrics.trip_metrics, ["trip_id", "route_id", "start_time", "start_date"],
     ["vehicle_count", "gps_points"]),
], ids=["route", "trip"])
def test_sketched_counts_match_exact_counts(flat, approx, exact, keys, counts):
    a_df, e_df = approx(flat), exact(flat)
    assert a_df.dtypes == e_df.dtypes
    a, e = _by_key(a_df, keys), _by_key(e_df, keys)
    assert a.keys() == e.keys()
    beyond = 0
    for key, want in e.items():
        got = a[key]
        for c in want:
            if c not in counts:
                assert got[c] == want[c], (key, c)
            elif want[c] <= EXACT_RANGE:
                assert got[c] == want[c], (key, c)
            else:
                beyond += 1
                assert abs(got[c] - want[c]) <= 0.05 * want[c], (key, c, got[c], want[c])
    assert beyond > 0


def test_empty_string_is_a_value_and_null_is_not(flat):
    hot = metrics.route_metrics_approx(flat).where(F.col("route_id") == "hot").first()
    assert hot.vehicle_count == 6
    assert hot.trip_count == 1


@pytest.mark.parametrize("build", [metrics.route_metrics_approx, metrics.trip_metrics_approx],
                         ids=["route", "trip"])
def test_sketched_metrics_aggregate_once_without_expand(flat, build):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        build(flat).explain()
    plan = buf.getvalue()
    assert "Expand" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
