"""Speed percentiles, traffic changes and publishing delays against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetbeat.plans import job_steps, speeds, speeds_sql
from rowcompare import assert_same_rows, duck_connection

TABLES = ("vehicle_reports", "snapshot_files", "job_steps", "poller_log")
NOON = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", [(speeds.route_slowdowns, speeds_sql.ROUTE_SLOWDOWNS_SQL),
                                      (job_steps.dashboard_lag, speeds_sql.DASHBOARD_LAG_SQL),
                                      (job_steps.launcher_picks, speeds_sql.LAUNCHER_PICKS_SQL)], ids=["slowdowns", "lag", "picks"])
def test_job_equals_reference_sql(spark, data_root, folder, job, sql):
    path = str(data_root / folder)
    made = job(spark, path)
    for name, kind in made.dtypes:
        if kind == "double":  # last digits differ; no microseconds lie half-way after the shift
            made = made.withColumn(name, F.round(F.col(name) + 2.3e-6, 5))
            sql = f"SELECT * REPLACE (round({name} + 2.3e-6, 5) AS {name}) FROM ({sql})"
    assert_same_rows(made, duck_connection(path, TABLES), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_are_within_one_percent(spark, data_root, folder):
    path = str(data_root / folder)
    made = speeds.speed_percentiles(spark, path).toPandas()
    con = duck_connection(path, TABLES)
    made["period_start"] = made["period_start"].astype("datetime64[us]")
    con.register("made", made)
    joined = f"({speeds_sql.PERIOD_SPEEDS_SQL}) e JOIN made m ON e.route_id IS NOT DISTINCT FROM m.route_id AND e.period = m.period AND e.period_start = m.period_start"
    for p in (10, 50, 90):
        below, upto, n, speeds_n = con.sql(
            f"SELECT max(b - {p / 100 + 0.01} * n), min(u - {p / 100 - 0.01} * n), count(*), bool_and(n = s) FROM (SELECT count(*) AS n, any_value(m.speeds) AS s, "
            f"count(*) FILTER (speed < p{p}) AS b, count(*) FILTER (speed <= p{p}) AS u FROM {joined} GROUP BY m.route_id, m.period, m.period_start)").fetchall()[0]
        assert below <= 0 <= upto and n == len(made) and speeds_n


def test_summaries_grow_by_appending(spark, tmp_path):
    polls = lambda rows: spark.createDataFrame([("R", NOON + dt.timedelta(minutes=m), v) for m, v in rows], "route_id string, poll_time timestamp, speed double")
    speeds.add_summaries(polls([(0, 10.0), (30, 20.0), (90, 70.0)]), f"{tmp_path}/s")
    speeds.add_summaries(polls([(10, 30.0), (20, float("nan")), (21, -1.0), (22, None)]), f"{tmp_path}/s")
    stored = spark.read.parquet(f"{tmp_path}/s")
    got = {(r.period_start.hour, r.speeds, r.p10, r.p50, r.p90) for p in ("hour", "day") for r in speeds.percentiles(stored, p).collect()}
    assert got == {(12, 3, 10.0, 20.0, 30.0), (13, 1, 70.0, 70.0, 70.0), (0, 4, 10.0, 20.0, 70.0)}


def test_a_planted_slowdown_is_dated(spark):
    series = {"slow": [40, 41, 39, 40, 20, 21, 19, 20, 20], "flat": [30] * 9, "short": [40, 40, 40, 9, 9], "early": [9, 40, 40, 40, 40, 40]}
    rows = [(r, NOON + dt.timedelta(minutes=5 * i), float(v)) for r, values in series.items() for i, v in enumerate(values)]
    got = {r.route_id: r for r in speeds.traffic_changes(spark.createDataFrame(rows, "route_id string, poll_time timestamp, speed double")).collect()}
    assert set(got) == {"slow", "early"}
    assert (got["slow"].changed_at.minute, got["slow"].before_kmh, got["slow"].after_kmh) == (20, pytest.approx(40), pytest.approx(20))
    assert got["slow"].clarity > 0.99 and got["early"].changed_at.minute == 15
