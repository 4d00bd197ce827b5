"""The dashboard refresh end to end, from each feed's newest snapshot.

:func:`dashboard` returns every panel as a lazy table: the KPI row and its text, the
route picker, the map points, the long-stopped and delay-risk rankings and the route
freshness list. Filter scope follows the dashboard: the KPIs, the route picker and
the long-stopped list ignore the route filter; the map and freshness list take the
route filter; the delay-risk list takes both the route filter and the trip search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.functions.times import coerce_utc
from fleetbeat.operators import fleet, rankings
from fleetbeat.params import DEFAULT, Thresholds
from fleetbeat.plans.refresh import refresh, refresh_tables, reporting_input
from fleetbeat.session import report_clock, scratch_path
from fleetbeat.sources import outputs
from fleetbeat.sources.tables import snapshot_files


# The lists of the page, in one table: every column that any of them has.
LISTS = ("route_list", "map_points", "long_stopped", "route_freshness", "delay_risk_trips")
LIST_COLUMNS = {"rank": "int", "route_id": "string", "trip_id": "string", "vehicle_id": "string", "latitude": "double",
                "longitude": "double", "seconds_since_update": "double", "status": "string", "avg_speed": "double",
                "last_update": "timestamp"}


def dashboard_from_tables(spark: SparkSession, vehicle_latest: DataFrame, route_metrics: DataFrame,
                          trip_metrics: DataFrame, as_of=None, thresholds: Thresholds = DEFAULT,
                          route: str | None = None, pattern: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard panel from the three published tables (as Spark tables, or read
    back from Parquet or CSV: ``last_update`` is coerced to a UTC timestamp)."""
    vehicles = vehicle_latest.withColumn("last_update", coerce_utc(vehicle_latest, "last_update"))
    trips = trip_metrics.withColumn("last_update", coerce_utc(trip_metrics, "last_update"))
    located = fleet.located_vehicles(vehicles)
    aged = fleet.with_age(located, report_clock(spark, as_of))
    status = fleet.network_status(aged, route_metrics, thresholds)
    trip_list = rankings.trip_view(trips)
    return {
        "network_status": status,
        "status_summary": fleet.status_summary(status),
        "route_list": rankings.route_list(located),
        "long_stopped": rankings.long_stopped(aged, thresholds),
        "map_points": rankings.map_points(rankings.filter_route(located, route)),
        "route_freshness": rankings.route_freshness(rankings.filter_route(aged, route), thresholds),
        "delay_risk_trips": rankings.delay_risk_trips(
            rankings.search_trips(rankings.filter_route(trip_list, route), pattern)),
    }


def dashboard_from_published(spark: SparkSession, out_root: str, **kwargs) -> dict[str, DataFrame]:
    """Every panel from the tables a refresh published under ``out_root`` (registered
    as the ``*_parquet`` SQL views on the way)."""
    t = outputs.register_tables(spark, out_root)
    return dashboard_from_tables(spark, t["vehicle_latest"], t["route_metrics"], t["trip_metrics"], **kwargs)


def dashboard(spark: SparkSession, files: DataFrame, as_of=None, thresholds: Thresholds = DEFAULT,
              route: str | None = None, pattern: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard panel over the newest reporting snapshot of each feed.

    The panels share one parse of the files.
    """
    tables = refresh_tables(reporting_input(files))
    return dashboard_from_tables(spark, tables["vehicle_latest"], tables["route_metrics"],
                                 tables["trip_metrics"], as_of, thresholds, route, pattern)


def publish_panels(spark: SparkSession, panels: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Writes each panel as Parquet under ``out_root`` and registers it as the SQL view
    ``dashboard_<panel>``, so a page reads rows that are already computed."""
    served = {}
    for name, panel in panels.items():
        served[name] = spark.read.parquet(outputs.write_parquet(panel, out_root, name))
        served[name].createOrReplaceTempView(f"dashboard_{name}")
    return served


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every panel of the dashboard over ``<data_dir>/snapshot_files`` as a table (see
    :func:`publish_panels`) and returns the KPI row."""
    panels = dashboard(spark, snapshot_files(spark, data_dir))
    return publish_panels(spark, panels, scratch_path(spark, "dashboard"))["network_status"]


def panel_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """The page's lists as rows of one table: ``panel`` and :data:`LIST_COLUMNS`, NULL where a
    list has no such column."""
    def rows(name: str) -> DataFrame:
        own = panels[name].withColumnsRenamed({"lat": "latitude", "lon": "longitude"})
        return own.select(F.lit(name).alias("panel"), *[(F.col(c) if c in own.columns else F.lit(None)).cast(kind).alias(c)
                                                        for c, kind in LIST_COLUMNS.items()])

    return reduce(DataFrame.unionByName, map(rows, LISTS))


def published_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the published tables, builds every panel from them alone and leaves each as a
    table; returns the five lists as rows (see :func:`panel_rows`)."""
    root = scratch_path(spark, "published")
    tables = refresh(spark, snapshot_files(spark, data_dir), root)
    panels = dashboard_from_tables(spark, tables["vehicle_latest"], tables["route_metrics"], tables["trip_metrics"])
    return panel_rows(publish_panels(spark, panels, f"{root}/panels"))
