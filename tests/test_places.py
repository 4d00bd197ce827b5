"""Standing places, usual paths and waits against reference SQL and small cases by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetbeat.plans import paths

NOON = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)
ENDS = ["route_id", "runs", "start_cell", "end_cell"]


def driven(spark, tracks):
    """Made-up polls: each track is (vehicle, first second, cells), one cell per 30 seconds."""
    rows = [("R", "T", v, NOON + dt.timedelta(seconds=start + 30 * i), (y + 0.5) / 128, (x + 0.5) / 128)
            for v, start, cells in tracks for i, (y, x) in enumerate(cells)]
    return paths.run_stays(spark.createDataFrame(
        rows, "route_id string, trip_id string, vehicle_id string, poll_time timestamp, latitude double, longitude double"))


def test_rare_detours_are_left_out(spark):
    usual, detour = [(1, 1), (1, 2), (1, 2), (1, 3), (1, 4), (1, 5)], [(1, 1), (2, 2), (1, 5)]
    tracks = [(f"V{i}", 0, usual) for i in range(5)] + [("D", 0, detour), ("S", 0, [(1, 3)])]
    (row,) = paths.cheapest_paths(driven(spark, tracks)).collect()
    assert (row.runs, row.start_cell, row.end_cell) == (7, "1,1", "1,5")
    assert row.path == ["1,1", "1,2", "1,3", "1,4", "1,5"] and row.cost == pytest.approx(4 / 5)
    (alone,) = paths.cheapest_paths(driven(spark, [("S", 0, [(1, 3)] * 3)])).collect()
    assert (alone.path, alone.cost) == (["1,3"], 0.0)
    (apart,) = paths.cheapest_paths(driven(spark, [("A", 0, [(5, 5), (5, 6)]), ("B", 0, [(1, 1), (1, 2)]), ("C", 0, [(1, 1), (1, 3)]),
                                                   ("D", 0, [(6, 6), (0, 1)]), ("E", 0, [(7, 6), (0, 1)])])).collect()
    assert (apart.start_cell, apart.end_cell, apart.path, apart.cost) == ("1,1", "0,1", None, None)


def test_stays_go_on_over_midnight(spark):
    """Made-up polls, some at the same time: only the smallest cell of each time counts."""
    polls = [(-60, 1, 1), (-60, 1, 2), (-30, 1, 2), (0, 1, 2), (0, 9, 9), (30, 1, 2), (86_400, 1, 2), (86_430, 1, 3), (86_430, 1, 4), (86_460, 1, 3)]
    midnight = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)
    rows = [("R", "T", "V", midnight + dt.timedelta(seconds=s), (y + 0.5) / 128, (x + 0.5) / 128) for s, y, x in polls]
    stays = paths.run_stays(spark.createDataFrame(
        rows, "route_id string, trip_id string, vehicle_id string, poll_time timestamp, latitude double, longitude double"))
    got = stays.select("cell.x", F.unix_seconds("since") - int(midnight.timestamp()), "came_from.x").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(1, -60, None), (2, -30, 1), (3, 86_430, 2)]


def test_routes_are_searched_in_many_tasks(spark):
    found = paths.cheapest_paths(driven(spark, [("A", 0, [(1, 1), (1, 2)])]).withColumn("route_id", F.explode(F.array(*map(F.lit, "ABCDEFGH")))))
    assert found.groupBy(F.spark_partition_id()).count().count() > 1


def test_waits_of_uneven_service(spark):
    go = [(1, 1), (1, 2)]
    rows = paths.step_waits(driven(spark, [("A", 0, go), ("B", 600, go), ("C", 600, go), ("D", 900, go + go)])).collect()
    assert [tuple(r) for r in rows] == [("R", "1,1", "1,2", 3, 450.0, 600, 250.0, 25.0)]
