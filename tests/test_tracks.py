"""Arrival estimates and recovered vehicle ids against reference SQL and small cases by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetbeat.params import utc
from fleetbeat.plans import arrivals, lost_ids, tracks_sql
from rowcompare import assert_same_rows, duck_connection

NOON = utc(2025, 6, 2, 12)
KM = 1 / 111.195  # degrees of latitude


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_journeys_equal_reference_sql_and_estimates_beat_the_median(spark, data_root, folder):
    path = str(data_root / folder)
    made = arrivals.arrival_estimates(spark, path)
    assert_same_rows(made.drop("estimated_seconds"), duck_connection(path, tables=("vehicle_reports",)), tracks_sql.JOURNEYS_SQL)
    assert made.where("estimated_seconds is null or estimated_seconds <= 0").count() == 0
    (error,) = arrivals.estimate_error(made).collect()
    assert error.estimates > 1000 and error.mean_error < 0.9 * error.median_guess_error


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_ids_equal_reference_sql(spark, data_root, folder):
    path = str(data_root / folder)
    made = lost_ids.recovered_vehicle_ids(spark, path).withColumn("distance_m", F.round(F.col("distance_m") + 1e-5, 3))
    sql = f"SELECT * REPLACE (round(distance_m + 1e-5, 3) AS distance_m) FROM ({tracks_sql.RECOVERED_VEHICLE_IDS_SQL})"
    assert made.count() > 0
    assert_same_rows(made, duck_connection(path, tables=("vehicle_reports",)), sql)


def polled(spark, rows):
    """Made-up reports: (seconds after noon, vehicle, kilometres north, trip), one file per time."""
    return spark.createDataFrame(
        [(f"f{s}", "north", NOON + dt.timedelta(seconds=s), v, "R", trip, 10 + km * KM if km is not None else None, 5.0)
         for s, v, km, trip in rows],
        "source_file string, feed string, poll_time timestamp, vehicle_id string, route_id string, trip_id string, latitude double, longitude double")


def test_travel_times_and_fallbacks(spark):
    rows = [(s, "A", s / 290, "T") for s in range(0, 1000, 30)]  # a kilometre in 290 s, polled every 30
    rows += [(250, "B", 0, "T"), (1500, "B", 5, "T"), (230, "C", 0, "T"), (900, "C", 9, "T"), (300, "D", 0, "T")]
    fixes = arrivals.vehicle_fixes(polled(spark, rows))
    at = NOON + dt.timedelta(seconds=300)
    found = lambda *limit: {r.vehicle_id: r.travel_seconds for r in arrivals.journeys(fixes, at, at, *limit).collect()}
    assert found() == {"A": 300, "B": 1250}  # the fix of C is too old, and D stays
    assert found(600) == {"A": 300} and found(1250) == {"A": 300, "B": 1250}
    asked = arrivals.journeys(fixes, at, at)
    learned = arrivals.travel_summaries(asked)
    guess = lambda asked, learned: {r.estimated_seconds for r in arrivals.with_estimates(asked, learned).collect()}
    assert guess(asked, learned.where("false")) == {arrivals.DEFAULT_SECONDS}
    assert guess(asked, learned) == guess(asked.withColumn("route_id", F.lit("new")), learned) and guess(asked, learned) <= {300.0, 1250.0}
    assert arrivals.estimate_error(arrivals.with_estimates(asked.where("false"), learned)).first().estimates == 0


def test_each_must_be_the_nearest_of_the_other(spark):
    rows = [(0, "A", 0.0, "T1"), (0, "B", 1.0, None), (0, "C", 2.0, "T3"), (30, "C", None, None),  # C is there without a position
            (30, None, 0.1, "T1"), (30, None, 0.1, "T1"), (30, None, 0.2, "T1"), (30, None, 0.9, "T2"), (30, None, 2.0, "T3"),
            (0, "E", 10.0, "T5"), (30, None, 11.3, "T5"),  # 1.3 km in 30 s is too fast
            (100, None, 0.0, "T1")]  # nobody was seen in the minute before
    got = {(r.source_file, r.vehicle_id): (r.trip_id, round(r.distance_m), r.same_trip) for r in lost_ids.matched_reports(polled(spark, rows)).collect()}
    assert got == {("f30", "A"): ("T1", 100, True), ("f30", "B"): ("T2", 100, None)}
    assert lost_ids.matched_reports(polled(spark, rows).where("false")).count() == 0


def test_earlier_sightings_are_found_across_blocks_with_one_shuffle_of_the_reports(spark):
    edge = lost_ids.BLOCK_SECONDS  # noon is the start of a block
    rows = [(edge - 15, "A", 0.0, "T1"), (edge - 45, "B", 3.0, "T2"), (edge - 15, "B", None, "T2"), (edge - 90, "C", 5.0, "T3"),
            (edge + 15, "D", 9.0, "T4"), (edge + 15, None, 0.1, "T1"), (edge + 45, "A", 0.3, "T1"), (edge + 45, None, 9.1, "T4")]
    files = polled(spark, rows).select("source_file", "feed", F.unix_seconds("poll_time").alias("t")).distinct()
    missing = lost_ids.missing_vehicles(polled(spark, rows), files)
    late = {(r.source_file, r.vehicle_id, r.last_trip) for r in missing.where(F.col("source_file") > f"f{edge}").collect()}
    assert late == {(f"f{edge + 15}", "A", "T1"), (f"f{edge + 15}", "B", "T2"), (f"f{edge + 45}", "D", "T4")}
    plan = missing._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not any("vehicle_id" in line for line in dealt)
