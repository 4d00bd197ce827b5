"""Properties: results ignore input order and partitioning; plans stay in the JVM."""

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from fleetbeat.operators import fleet, latest, metrics, rankings
from fleetbeat.plans import dashboard, refresh, reports
from fleetbeat.plans.reports import flat_reports
from rowcompare import spark_rows

AS_OF = 1748876400


@pytest.fixture(scope="module")
def flat(spark, data_root):
    return flat_reports(spark, str(data_root / "odd")).cache()


def _layouts(df):
    yield df.repartition(1)
    yield df.repartition(13)
    yield df.orderBy(F.rand(3)).repartition(5, "route_id")
    yield df.orderBy(F.rand(7))


@pytest.mark.parametrize("build", [
    lambda f: latest.vehicle_latest(f),
    lambda f: metrics.route_metrics(f),
    lambda f: metrics.trip_metrics(f),
    lambda f: fleet.network_status(fleet.with_age(fleet.located_vehicles(latest.vehicle_latest(f)), AS_OF),
                                   metrics.route_metrics(f)),
    lambda f: rankings.route_list(fleet.located_vehicles(latest.vehicle_latest(f))),
    lambda f: rankings.long_stopped(fleet.with_age(fleet.located_vehicles(latest.vehicle_latest(f)), AS_OF)),
    lambda f: rankings.delay_risk_trips(rankings.trip_view(metrics.trip_metrics(f))),
    lambda f: metrics.route_metrics_approx(f),
    lambda f: metrics.trip_metrics_approx(f),
], ids=["vehicle_latest", "route_metrics", "trip_metrics", "network_status", "route_list", "long_stopped",
        "delay_risk_trips", "route_metrics_approx", "trip_metrics_approx"])
def test_results_ignore_order_and_partitioning(flat, build):
    want = spark_rows(build(flat))
    for layout in _layouts(flat):
        assert spark_rows(build(layout)) == want


def test_newest_report_is_limited_before_the_shuffle(flat):
    """Each map task keeps one row per vehicle before rows move between tasks."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        latest.vehicle_latest(flat).explain()
    lines = [ln for ln in buf.getvalue().splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    exchange = next(i for i, ln in enumerate(lines) if "Exchange hashpartitioning(vehicle_id" in ln)
    assert any("WindowGroupLimit" in ln for ln in lines[exchange + 1:]), lines
