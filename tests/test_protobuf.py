"""Protobuf payload decoding, ingest and JSON landing on payloads built in the test.

All payload contents (ids, plates, positions, the HTML error page) are made up.
"""

import pytest
from pyspark.sql import functions as F

from fleetbeat.functions.times import event_time
from fleetbeat.operators import landing
from fleetbeat.plans import feed_ingest


def test_real_payloads_land_and_read_back(spark, sf001, tmp_dir):
    ingested = feed_ingest.ingest_feed_payloads(spark, sf001, landing_root=tmp_dir)
    cols = ["vehicle_id", "route_id", "trip_id", "trip_start_time", "trip_start_date", "license_plate",
            "latitude", "longitude", "speed", "bearing"]
    want = ingested.where(F.col("error").isNull()).select(*cols, event_time("timestamp").alias("t"))
    files = feed_ingest.read_landed_snapshots(spark, tmp_dir)
    back = landing.report_rows(landing.with_reports(landing.snapshots(files))).select(
        *cols, F.col("event_time").alias("t"))
    assert want.count() > 0
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0
