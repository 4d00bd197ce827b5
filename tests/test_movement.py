"""Movement jobs against their reference SQL, and small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from fleetbeat import schemas
from fleetbeat.operators.components import connected_components
from fleetbeat.operators.flatten import flatten_reports
NOON = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)


def polled(spark, rows):
    """Made-up reports: (seconds after noon, vehicle, route, trip, start date, start time,
    latitude, longitude, speed), each polled at the time of its fix."""
    data = []
    for s, vehicle, route, trip, date, time, lat, lon, speed in rows:
        at = NOON + dt.timedelta(seconds=s)
        data.append(((trip, route, time, date), (vehicle, None), (lat, lon, speed, None), str(int(at.timestamp())),
                     f"f{s}", "north", at))
    schema = T.StructType([*schemas.REPORT, *T.StructType.fromDDL("source_file string, feed string, poll_time timestamp")])
    return flatten_reports(spark.createDataFrame(data, schema), keep=["source_file", "feed", "poll_time"])


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(5000, 1000 + i) for i in range(500)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(500)} | {5000: 1000}
