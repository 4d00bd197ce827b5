"""Archive, outages, tick log, standardised reports and the published dashboard, against
reference SQL and on small snapshots made up for the tests."""

import datetime as dt
import json

import pytest

from fleetbeat import schemas
from fleetbeat.operators import landing
from fleetbeat.operators.flatten import flatten_reports
from fleetbeat.plans import archive, dashboard, outages, standardise
from fleetbeat.streaming.refresh import tick_candidates, tick_log
from rowcompare import  spark_rows
NOON = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """Files from (feed, poll second, landing second, content or list of reports)."""
    data = []
    for feed, polled, at, content in rows:
        text = content if isinstance(content, str) else json.dumps(content)
        stamp = (NOON + dt.timedelta(seconds=polled)).strftime("%Y%m%dT%H%M%SZ")
        data.append((f"/in/{feed}/vehicle_positions_{stamp}.json", NOON + dt.timedelta(seconds=at), len(text), text))
    return spark.createDataFrame(data, schemas.LANDED_FILE)


def bus(name, **more):
    return {"vehicle": {"id": name}, "position": {"latitude": 1.5, "longitude": 2.25, "speed": 3.0}, "timestamp": "1748865600", **more}


def seconds(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() - NOON.timestamp())


def test_archive_takes_only_new_files_and_keeps_every_field(spark, tmp_path):
    first = [("0008", 0, 5, [bus("A", occupancy={"level": 2}), bus("A")]), ("0008", 30, 35, "[]"), ("0008", 60, 65, '[{"a"')]
    files = landed(spark, first + [("0008", 3600, 3605, [5, bus("B", note="x")]), ("b=c/d", 0, 5, "")])
    root = str(tmp_path / "archive")
    archive.archive_snapshots(landing.snapshots(landed(spark, first)), root)
    for _ in range(2):
        archive.archive_snapshots(landing.snapshots(files), root)
        rows = archive.archive_summary(archive.archived_files(spark, root)).collect()
        assert sorted((r.feed, r.hour.hour, r.snapshots, r.empty, r.broken, r.reports) for r in rows) == [
            ("0008", 12, 3, 1, 1, 2), ("0008", 13, 1, 0, 0, 1), ("d", 12, 1, 0, 1, 0)]
    kept = [json.loads(r.report) for r in archive.archived_reports(spark, root).collect()]
    assert bus("A", occupancy={"level": 2}) in kept and bus("B", note="x") in kept and len(kept) == 3
    assert {(r.feed, r.path[-8:]) for r in archive.broken_files(spark, root).collect()} == {("0008", "00Z.json"), ("d", "00Z.json")}
    again = landing.report_rows(landing.with_reports(landing.snapshots(files)))
    assert spark_rows(archive.flat_archive(spark, root).select(again.columns)) == spark_rows(again)


def test_a_run_that_broke_off_is_not_seen(spark, tmp_path):
    files, root = landing.snapshots(landed(spark, [("n", 0, 5, [bus("A")])])), str(tmp_path / "archive")
    archive.archive_snapshots(files, root)
    done = archive.archived_reports(spark, root).drop("run")
    done.write.partitionBy("feed", "hour").parquet(f"{root}/reports/run=lost")  # its list of files was never written
    assert archive.archived_reports(spark, root).count() == 1


def test_outages(spark):
    snaps = landed(spark, [("n", 0, 0, [bus("A")]), ("n", 30, 30, "[]"), ("n", 60, 60, "[{"), ("n", 90, 90, [bus("A")]),
                           ("n", 90, 91, "[]"), ("n", 135, 135, [bus("A")]), ("n", 200, 200, ""), ("n", 400, 400, "[]"),
                           ("quiet", 0, 0, "[]")])
    snaps = landing.with_reports(landing.snapshots(snaps)).selectExpr("feed", "path", "snapshot_time", "complete",
                                                                      "size(reports) > 0 AS usable")
    gaps = outages.usable_gaps(snaps, NOON + dt.timedelta(seconds=300))
    at = lambda s: NOON + dt.timedelta(seconds=s)
    log = [("h", at(1), "[INFO] Uploaded to: /in/n/vehicle_positions_20250602T120000Z.json"), ("h", at(0), "Early: x"),
           ("h", at(90), "Timeout: x"), ("h", at(105), "Timeout: x"), ("h", at(150), "Timeout: y"), ("h", at(165), "Timeout: y"),
           ("h", at(170), "Broken pipe"), ("h", at(301), "Late: x"), ("other", at(40), "Foreign: x")]
    log = spark.createDataFrame([(*r, "/transit/poller") for r in log],
                                "log_stream string, log_time timestamp, message string, log_group string")
    rows = outages.with_errors(gaps, outages.logged_errors(log, snaps)).collect()
    assert sorted((r.feed, seconds(r.outage_start), seconds(r.outage_end), r.ongoing, r.empty_polls, r.broken_polls, r.errors)
                  for r in rows) == [("n", 0, 90, False, 1, 1, ["Timeout"]), ("n", 135, 300, True, 0, 1, ["Broken pipe", "Timeout"])]


def test_tick_log_does_not_depend_on_batches(spark):
    rows = [("n", 0, 10, [bus("A"), bus("A")]), ("n", 30, 30, [bus("A"), bus(None)]), ("n", 60, 200, [bus("B")]),
            ("n", 90, 100, [bus("C")]), ("n", 120, 121, "[]"), ("n", 150, 301, [bus("D"), bus("E")]), ("n", 140, 310, [bus("F")])]
    expected = [(30, 30, 2, 1, 0, 90), (120, 90, 1, 1, 30, 210), (330, 150, 2, 2, 180, None)]
    one = tick_candidates(landed(spark, rows))
    each = tick_candidates(landed(spark, rows[:1]))
    for row in reversed(rows[1:]):
        each = each.unionByName(tick_candidates(landed(spark, [row])))
    for candidates in (one, each):
        assert sorted((seconds(r.tick), seconds(r.snapshot_time), r.reports, r.vehicles, r.age_seconds, r.shown_seconds)
                      for r in tick_log(candidates).collect()) == expected


def test_standard_values_merge_spellings_and_stay(spark):
    report = lambda vehicle, lat, speed, bearing: (("t1 ", " straße", " ", None), (vehicle, "\tX"), (lat, 5.0, speed, bearing), "1748865600")
    nan = float("nan")
    flat = flatten_reports(spark.createDataFrame([report(" b1", 1.0, -1.0, 361.0), report("B1 ", 1.0, nan, nan),
                                                  report("B1", 91.0, 0.0, 360.0)], schemas.REPORT))
    once = standardise.standard_values(flat)
    assert spark_rows(standardise.standard_values(once)) == spark_rows(once)
    merged = standardise.merge_repeats(once.selectExpr("*", "'n' AS feed", "event_time AS poll_time")).collect()
    assert sorted((r.route_id, r.trip_id, r.trip_start_time, r.vehicle_id, r.license_plate, r.latitude is None,
                   r.longitude is None, r.speed is None, r.copies) for r in merged) == [
        ("STRASSE", "T1", None, "B1", "\tX", False, False, True, 2), ("STRASSE", "T1", None, "B1", "\tX", True, True, False, 1)]


def test_dashboard_rows_equal_the_panels(spark, data_root):
    path = str(data_root / "sf0.01")
    rows = dashboard.published_dashboard(spark, path)
    assert rows.columns == ["panel", *dashboard.LIST_COLUMNS]
    panels = dashboard.dashboard(spark, dashboard.snapshot_files(spark, path))
    for name in dashboard.LISTS:
        own = panels[name].withColumnsRenamed({"lat": "latitude", "lon": "longitude"})
        assert spark_rows(rows.where(rows.panel == name).select(own.columns)) == spark_rows(own)
        assert spark_rows(spark.table(f"dashboard_{name}")) == spark_rows(panels[name])


def test_reports_are_dealt_out_before_merging(spark, data_root):
    polled = standardise.polled_reports(spark, str(data_root / "sf0.01"))
    plan = standardise.merge_repeats(standardise.standard_values(polled))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
