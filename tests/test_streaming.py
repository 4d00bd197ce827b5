"""Streaming jobs on a landing folder built in the test: several micro-batches, a
restart from the checkpoint, late, empty and broken files. All file contents are
made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetbeat.operators import landing
from fleetbeat.plans.refresh import refresh
from fleetbeat.streaming import queries

BASE = 1748865600  # 2025-06-02T12:00:00Z


def _report(vehicle, route, speed, ts):
    return ('{"trip": {"trip_id": "T_%s", "route_id": "%s"}, "vehicle": {"id": "%s"}, '
            '"position": {"latitude": 41.0, "longitude": -63.0, "speed": %s}, "timestamp": "%d"}'
            % (vehicle, route, vehicle, speed, ts))


def _land(folder, stamp_offset, reports, landed_offset, raw=None):
    sec = BASE + stamp_offset
    stamp = dt.datetime.fromtimestamp(sec, dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    path = os.path.join(folder, "zone-1", f"vehicle_positions_{stamp}.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(raw if raw is not None else "[" + ", ".join(reports) + "]")
    os.utime(path, (BASE + landed_offset, BASE + landed_offset))
    return path


def _batch_files(spark, folder):
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"), "length",
                    F.col("content").cast("string").alias("content")))


def _epoch(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def folder(tmp_dir):
    root = os.path.join(tmp_dir, "landing")
    _land(root, 0, [_report("V1", "R1", 10.0, BASE - 5), _report("V2", "R1", 0.0, BASE - 100)], 2)
    _land(root, 30, [_report("V1", "R1", 12.0, BASE + 25)], 32)
    return root


def test_json_reader_matches_strict_landing_read(spark, folder):
    from fleetbeat.sources.landing import read_landing_folder, read_snapshot_reports

    _land(folder, 60, [], 61)                   # an empty poll
    _land(folder, 90, [], 92, raw="[{\"trip\":")  # cut off mid-array
    cols = ["feed", "snapshot_time", "vehicle_id", "route_id", "speed", "event_time"]
    via_json = read_snapshot_reports(spark, folder)
    strict = queries.positions(read_landing_folder(spark, folder))
    assert _rows(via_json, cols) == _rows(strict, cols)
    assert via_json.count() == 3
