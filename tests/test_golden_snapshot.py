"""A hand-built 14-report snapshot whose every table and KPI is worked out by hand.

All ids, plates and positions are made up for the test. ``as_of`` is
2024-01-01T00:05:00Z and each report's fix time is ``as_of - age``.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.operators import fleet, latest, metrics, rankings
from fleetbeat.operators.flatten import flatten_reports

AS_OF = 1704067500
NO = object()  # marks an absent struct

# (vehicle, route, trip, age, speed, position present)
ROWS = [
    ("V1", "R1", "Wd_R1_1", 40, 20.0, True),
    ("V1", "R1", "Wd_R1_1", 10, 40.0, True),
    ("V2", "R1", "Wd_R1_1", 10, 30.0, True),
    ("V3", "R2", "Wd_R2_1", 30, 30.0, True),
    ("V4", "R2", "Wd_R2_2", 90, 0.0, True),
    ("V5", "R3", "Wd_R3_1", 60, 10.0, True),
    ("V6", "R3", "Wd_R3_2", 200, 0.0, True),
    ("V7", "R4", "We_R4_1", 50, None, True),
    ("V7", "R4", "We_R4_1", 5, None, False),
    ("V8", None, None, 20, 4.0, True),
    (None, "R5", "We_R5_1", 120, 0.0, True),
    (None, "R5", "We_R5_1", 150, 50.0, True),
    ("V9", "R6", "We_R6_1", None, 45.0, True),
    ("V10", "R1", "Wd_R1_2", 70, 30.0, True),
]


@pytest.fixture(scope="module")
def flat(spark):
    data = []
    for vid, route, trip, age, speed, has_pos in ROWS:
        data.append((
            (trip, route, "00:00:00", "20240101") if route is not None else None,
            (vid, "PV1") if vid is not None else None,
            (3.139, 101.687, speed, 90.0) if has_pos else None,
            str(AS_OF - age) if age is not None else None,
        ))
    reports = spark.createDataFrame(data, schemas.REPORT)
    return flatten_reports(reports)


@pytest.fixture(scope="module")
def tables(flat):
    lat = latest.vehicle_latest(flat)
    located = fleet.located_vehicles(lat)
    aged = fleet.with_age(located, AS_OF)
    return {
        "latest": lat, "located": located, "aged": aged,
        "routes": metrics.route_metrics(flat), "trips": metrics.trip_metrics(flat),
    }


def _age(ts):
    return None if ts is None else AS_OF - ts.replace(tzinfo=dt.timezone.utc).timestamp()


def test_vehicle_latest_keeps_newest_report_per_vehicle(tables):
    rows = tables["latest"].collect()
    assert len(rows) == 11
    by_vehicle = {r.vehicle_id: r for r in rows}
    assert by_vehicle["V1"].speed == 40.0
    assert by_vehicle["V7"].latitude is None  # newest report has no position
    assert _age(by_vehicle[None].last_update) == 120
    assert tables["located"].count() == 10


def test_route_metrics(tables):
    got = {r.route_id: (r.vehicle_count, r.trip_count, r.avg_speed, r.max_speed, r.min_speed,
                        _age(r.last_update)) for r in tables["routes"].collect()}
    assert got == {
        "R1": (3, 2, 30.0, 40.0, 20.0, 10),
        "R2": (2, 2, 15.0, 30.0, 0.0, 30),
        "R3": (2, 2, 5.0, 10.0, 0.0, 60),
        "R4": (1, 1, None, None, None, 5),
        "R5": (0, 1, 25.0, 50.0, 0.0, 120),
        "R6": (1, 1, 45.0, 45.0, 45.0, None),
        None: (1, 0, 4.0, 4.0, 4.0, 20),
    }


def test_trip_metrics_and_delay_risk_order(tables):
    ranked = rankings.delay_risk_trips(rankings.trip_view(tables["trips"])).collect()
    assert [r.trip_id for r in ranked] == [
        "Wd_R2_2", "Wd_R3_2", None, "Wd_R3_1", "We_R5_1", "Wd_R1_1", "Wd_R1_2", "Wd_R2_1", "We_R6_1", "We_R4_1"]
    assert [r.rank for r in ranked] == list(range(1, 11))
    gps = {r.trip_id: r.gps_points for r in tables["trips"].collect()}
    assert gps["Wd_R1_1"] == 2 and gps["We_R5_1"] == 2 and gps["We_R6_1"] == 0 and gps["We_R4_1"] == 2


def test_network_status(tables):
    row = fleet.network_status(tables["aged"], tables["routes"]).collect()[0]
    assert (row.total_buses, row.pct_stopped, row.pct_stale) == (9, 33.3, 44.4)
    assert (row.congested_routes, row.total_routes) == (2, 6)
    assert row.avg_network_speed == 20.7
    assert row.passenger_risk == "HIGH"
    text = fleet.status_summary(fleet.network_status(tables["aged"], tables["routes"])).collect()[0]
    assert text.routes_congested == "2/6"
    assert text.stopped_label == "33.3%" and text.stale_label == "44.4%"
    assert text.passenger_text.endswith("2 routes show congestion")


def test_long_stopped(tables):
    rows = rankings.long_stopped(tables["aged"]).collect()
    assert [(r.rank, r.route_id, r.trip_id, r.vehicle_id, r.seconds_since_update) for r in rows] == [
        (1, "R3", "Wd_R3_2", "V6", 200.0), (2, "R5", "We_R5_1", None, 120.0)]


def test_search_trips_is_case_insensitive_regex(tables):
    trips = rankings.search_trips(rankings.trip_view(tables["trips"]), "wd_r[12]")
    assert sorted(r.trip_id for r in trips.collect()) == ["Wd_R1_1", "Wd_R1_2", "Wd_R2_1", "Wd_R2_2"]


def test_route_freshness(tables):
    got = {r.route_id: (r.seconds_since_update, r.status)
           for r in rankings.route_freshness(tables["aged"]).collect()}
    assert got == {"R1": (10.0, "Fresh"), "R2": (30.0, "Delayed"), "R3": (60.0, "Stale"),
                   "R5": (120.0, "Stale"), "R6": (None, "Stale")}


def test_route_filter_leaves_kpis_and_long_stopped_alone(tables):
    only_r1 = rankings.filter_route(tables["aged"], "R1")
    assert sorted(r.vehicle_id for r in only_r1.collect()) == ["V1", "V10", "V2"]
    assert rankings.filter_route(tables["aged"], None).count() == 10


def test_route_list_and_bands(tables):
    ranks = [(r.route_id, r.rank) for r in rankings.route_list(tables["located"]).orderBy("rank").collect()]
    assert ranks == [("R1", 1), ("R2", 2), ("R3", 3), ("R5", 4), ("R6", 5)]
    bands = {r.route_id: r.band for r in rankings.route_speed_bands(tables["routes"]).collect()}
    assert bands == {"R1": "Normal", "R2": "Slow", "R3": "Congested", "R4": None, "R5": "Slow",
                     "R6": "Normal", None: "Congested"}


def test_empty_fleet_gives_zero_shares_and_null_speed(spark, tables):
    none_located = tables["aged"].where(F.lit(False))
    no_routes = tables["routes"].where(F.lit(False))
    row = fleet.network_status(none_located, no_routes).collect()[0]
    assert (row.total_buses, row.pct_stopped, row.pct_stale, row.passenger_risk) == (0, 0.0, 0.0, "LOW")
    assert row.avg_network_speed is None
