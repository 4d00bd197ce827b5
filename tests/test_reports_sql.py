"""Every report-archive job equals its reference SQL over the sf0.01 tables."""

import pytest

from fleetbeat.plans import reports, reports_sql, sweeps
from rowcompare import assert_same_rows, duck_connection

CASES = {
    "flattened_reports": (reports.flattened_reports, reports_sql.FLATTEN_REPORTS_SQL),
    "event_times": (reports.event_times, reports_sql.EVENT_TIMES_SQL),
    "validated_reports": (reports.validated_reports, reports_sql.VALIDATE_REPORTS_SQL),
    "quarantine_summary": (reports.quarantine_summary, reports_sql.QUARANTINE_SUMMARY_SQL),
    "vehicle_latest": (reports.vehicle_latest, reports_sql.VEHICLE_LATEST_SQL),
    "route_metrics": (reports.route_metrics, reports_sql.ROUTE_METRICS_SQL),
    "trip_metrics": (reports.trip_metrics, reports_sql.TRIP_METRICS_SQL),
    "route_metrics_per_snapshot": (reports.route_metrics_per_snapshot, reports_sql.ROUTE_METRICS_PER_SNAPSHOT_SQL),
    "route_view": (reports.route_view, reports_sql.ROUTE_VIEW_SQL),
    "trip_view": (reports.trip_view, reports_sql.TRIP_VIEW_SQL),
    "report_ages": (reports.report_ages, reports_sql.REPORT_AGES_SQL),
    "located_vehicles": (reports.located_vehicles, reports_sql.LOCATED_VEHICLES_SQL),
    "stopped_vehicles": (reports.stopped_vehicles, reports_sql.STOPPED_VEHICLES_SQL),
    "stale_vehicles": (reports.stale_vehicles, reports_sql.STALE_VEHICLES_SQL),
    "fleet_size": (reports.fleet_size, reports_sql.FLEET_SIZE_SQL),
    "stopped_share": (reports.stopped_share, reports_sql.STOPPED_SHARE_SQL),
    "stale_share": (reports.stale_share, reports_sql.STALE_SHARE_SQL),
    "route_congestion": (reports.route_congestion, reports_sql.ROUTE_CONGESTION_SQL),
    "network_speed": (reports.network_speed, reports_sql.NETWORK_SPEED_SQL),
    "network_status": (reports.network_status, reports_sql.NETWORK_STATUS_SQL),
    "network_status_by_feed": (reports.network_status_by_feed, reports_sql.NETWORK_STATUS_BY_FEED_SQL),
    "network_status_per_snapshot": (reports.network_status_per_snapshot,
                                    reports_sql.NETWORK_STATUS_PER_SNAPSHOT_SQL),
    "status_summary": (reports.status_summary, reports_sql.STATUS_SUMMARY_SQL),
    "route_vehicle_states": (reports.route_vehicle_states, reports_sql.ROUTE_VEHICLE_STATES_SQL),
    "route_list": (reports.route_list, reports_sql.ROUTE_LIST_SQL),
    "long_stopped": (reports.long_stopped, reports_sql.LONG_STOPPED_SQL),
    "delay_risk_trips": (reports.delay_risk_trips, reports_sql.DELAY_RISK_TRIPS_SQL),
    "filtered_delay_risk_trips": (reports.filtered_delay_risk_trips, reports_sql.FILTERED_DELAY_RISK_TRIPS_SQL),
    "route_freshness": (reports.route_freshness, reports_sql.ROUTE_FRESHNESS_SQL),
    "map_points": (reports.map_points, reports_sql.MAP_POINTS_SQL),
    "filter_route_vehicles": (reports.filter_route_vehicles, reports_sql.FILTER_ROUTE_VEHICLES_SQL),
    "filter_route_trips": (reports.filter_route_trips, reports_sql.FILTER_ROUTE_TRIPS_SQL),
    "search_trips": (reports.search_trips, reports_sql.SEARCH_TRIPS_SQL),
    "route_speed_bands": (reports.route_speed_bands, reports_sql.ROUTE_SPEED_BANDS_SQL),
    "speed_band_counts": (reports.speed_band_counts, reports_sql.SPEED_BAND_COUNTS_SQL),
    "stale_threshold_sweep": (sweeps.stale_threshold_sweep, reports_sql.STALE_THRESHOLD_SWEEP_SQL),
    "congestion_threshold_sweep": (sweeps.congestion_threshold_sweep, reports_sql.CONGESTION_THRESHOLD_SWEEP_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql, name)
