"""Column expressions: epoch parsing, stamps, rounding, labels, JSON shape checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetbeat.functions import (
    event_time,
    is_complete_array,
    snapshot_reports,
    snapshot_stamp,
    snapshot_time,
    stamp_time,
)


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).collect()[0].v


@pytest.mark.parametrize("text,expected", [
    ("1704067460", 1704067460),
    (" 1704067460 ", 1704067460),
    ("0", 0),
    ("253402300799", 253402300799),
    ("253402300800", None),
    ("9223372036854775807", None),
    ("99999999999999999999999", None),
    ("-1", None),
    ("17.5", None),
    ("1.7488656e9", None),
    ("x", None),
    ("", None),
    (None, None),
    ("+5", None),
])
def test_event_time_accepts_only_plain_epoch_integers(spark, text, expected):
    got = _one(spark, F.unix_seconds(event_time(F.col("t"))), text, "t string")
    assert got == expected


def test_event_time_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one(spark, F.unix_seconds(event_time(F.col("t"))), "1704067460", "t string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 1704067460


def test_snapshot_stamp_round_trip_in_any_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.createDataFrame([("/a/zone-1/vehicle_positions_20250602T120030Z.json",)], "p string").select(
            F.unix_seconds(snapshot_time("p")).alias("t"),
            snapshot_stamp(snapshot_time("p")).alias("s"),
            stamp_time(F.lit("20250230T000000Z")).alias("bad")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == int(dt.datetime(2025, 6, 2, 12, 0, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row.s == "20250602T120030Z"
    assert row.bad is None


def test_stamps_and_wall_clock_times_where_clocks_change(spark):
    from fleetbeat.functions import coerce_utc

    stamps = ["20251102T053000Z", "20251102T063000Z", "20250309T023000Z", "20250309T073000Z", "19691231T235959Z"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(s,) for s in stamps], "s string").select(
            "s", stamp_time("s").alias("t"), F.to_timestamp_ntz("s", F.lit("yyyyMMdd'T'HHmmss'Z'")).alias("wall"))
        rows = df.select("s", snapshot_stamp("t").alias("again"),
                         (F.unix_micros("t") == F.unix_micros(coerce_utc(df, "wall"))).alias("same")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r.again == r.s and r.same for r in rows)


@pytest.mark.parametrize("path,is_snap", [
    ("/landing/input/zone-0008/vehicle_positions_20250602T121430Z.json", True),
    ("/landing/input/zone-0008/vehicle_positions_20250602T121430Z.json.tmp", False),
    ("/landing/input/zone-0008/_manifest.txt", False),
    ("/landing/input/zone-0008/vehicle_positions_20251302T121430Z.json", False),
    ("vehicle_positions_20250602T121430Z.json", True),
])
def test_snapshot_names(spark, path, is_snap):
    assert (_one(spark, snapshot_time(F.col("p")), path, "p string") is not None) == is_snap


@pytest.mark.parametrize("content,complete,n", [
    ('[{"timestamp": "1"}, {"timestamp": "2"}]', True, 2),
    ("[]", True, 0),
    ("  [ ]\n", True, 0),
    ("", False, 0),
    ('[{"timestamp": "1"}, {"times', False, 0),
    ('{"timestamp": "1"}', False, 0),
    ('[{"timestamp": "1"}] trailing', False, 0),
    ("vehicle positions, one JSON array per poll\n", False, 0),
    ('[null, {"timestamp": "1"}]', True, 1),
    ('[{"timestamp": "1"}][{"timestamp": "2"}]', False, 0),
    ('[{"timestamp": "1"}] x ]', False, 0),
    ('[{"timestamp": "1"}]]', False, 0),
    ('[{"timestamp": "1"}], [2]', False, 0),
    ('[{"timestamp": "1"}], "more": [2]', False, 0),
    ('[5, {"timestamp": "1"}]', True, 1),
    ("[{'timestamp': '1'}]", False, 0),
    ('[{"timestamp": "it\'s 1"}]', True, 1),
    ('[{"timestamp": "1\t"}]', False, 0),
    ('[{"timestamp": NaN}]', False, 0),
    ('["{\\"timestamp\\": \\"1\\"}", [{}], {"timestamp": "2"}]', True, 1),
])
def test_snapshot_content(spark, content, complete, n):
    row = spark.createDataFrame([(content,)], "c string").select(
        is_complete_array("c").alias("ok"), F.size(snapshot_reports("c")).alias("n")).collect()[0]
    assert (row.ok, row.n) == (complete, n)


def test_coerce_utc_reads_text_and_timestamps_as_utc(spark):
    from fleetbeat.functions import coerce_utc

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        vals = ["2024-01-01T00:00:00.000Z", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00",
                "2024-01-01T05:30:00+05:30", "garbage", "", None]
        text = spark.createDataFrame([(v,) for v in vals], "v string")
        got = [r.us for r in text.select(F.unix_micros(coerce_utc(text, "v")).alias("us")).collect()]
        ts = spark.createDataFrame([(1704067200,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        same = ts.select(F.unix_seconds(coerce_utc(ts, "t")).alias("s")).collect()[0].s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1704067200000000] * 4 + [None, None, None]
    assert same == 1704067200


def test_write_snapshots_lands_one_array_per_poll(spark, tmp_dir):
    from fleetbeat import schemas
    from fleetbeat.operators import landing
    from fleetbeat.plans.feed_ingest import read_landed_snapshots
    from fleetbeat.sources.landing import write_snapshots

    # Two polls of one made-up feed; the second has one report.
    reports = spark.createDataFrame(
        [(("T1", "R1", None, None), ("V1", None), (1.5, 2.5, 0.0, None), "1704067200"),
         (("T2", "R1", None, None), ("V2", None), None, "1704067201"),
         (None, ("V1", "P 1"), (1.0, 2.0, 3.0, 4.0), None)], schemas.REPORT)
    reports = reports.withColumn("feed", F.lit("zone-9")).withColumn(
        "snapshot_time", F.when(F.col("timestamp").isNotNull(), F.timestamp_seconds(F.lit(1704067230)))
        .otherwise(F.timestamp_seconds(F.lit(1704067260))))
    write_snapshots(reports, tmp_dir)
    files = read_landed_snapshots(spark, tmp_dir)
    back = landing.report_rows(landing.with_reports(landing.snapshots(files)))
    got = sorted((r.snapshot_time.minute, r.snapshot_time.second, r.vehicle_id, r.speed) for r in back.collect())
    assert got == [(0, 30, "V1", 0.0), (0, 30, "V2", None), (1, 0, "V1", 3.0)]
