"""Jobs over an archive of position reports (the ``vehicle_reports`` table).

Each ``*(spark, data_dir)`` function reads ``<data_dir>/vehicle_reports.parquet`` and
returns a lazy DataFrame; nothing is collected. Clock-dependent jobs take ``as_of``
(default: :func:`fleetbeat.session.report_clock`). Thresholds default to the
dashboard's; pass a :class:`fleetbeat.params.Thresholds` to change them.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``vehicle_reports``; the test suite compares each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.functions.json import report_json
from fleetbeat.functions.paths import folder_name, snapshot_time
from fleetbeat.functions.times import event_time
from fleetbeat.operators import fleet, latest, metrics, rankings
from fleetbeat.operators.flatten import flatten_reports, quarantine_counts, validate_reports
from fleetbeat.params import DEFAULT, Thresholds
from fleetbeat.session import report_clock, scratch_path
from fleetbeat.sources.tables import vehicle_reports

OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def flat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report, repeats included: ``source_file``, the ten flat names, ``event_time``."""
    return flatten_reports(vehicle_reports(spark, data_dir), keep=["source_file"])


def _latest(spark, data_dir) -> DataFrame:
    return latest.vehicle_latest(flat_reports(spark, data_dir))


def _located_aged(spark, data_dir, as_of) -> DataFrame:
    located = fleet.located_vehicles(_latest(spark, data_dir))
    return fleet.with_age(located, report_clock(spark, as_of))


def _routes(spark, data_dir) -> DataFrame:
    return metrics.route_metrics(flat_reports(spark, data_dir))


def _trips(spark, data_dir) -> DataFrame:
    return metrics.trip_metrics(flat_reports(spark, data_dir))


# ---------------------------------------------------------------------------
# Report-level jobs
# ---------------------------------------------------------------------------


def flattened_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested reports to ``source_file``, the ten flat names and ``last_update``."""
    return flat_reports(spark, data_dir).withColumnRenamed("event_time", "last_update")


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_file, timestamp, event_time`` for every report: the fix time text and its
    parsed timestamp (NULL for anything that is not a whole epoch second in range)."""
    reports = vehicle_reports(spark, data_dir)
    return reports.select("source_file", "timestamp", event_time("timestamp").alias("event_time"))


def validated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with the list of format rules it breaks; no row is dropped."""
    return validate_reports(vehicle_reports(spark, data_dir), keep=["source_file"])


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: reports with no violation and reports with at least one."""
    return quarantine_counts(validated_reports(spark, data_dir))


# ---------------------------------------------------------------------------
# The three derived tables and their dashboard views
# ---------------------------------------------------------------------------


def vehicle_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest report per vehicle over the whole history."""
    return _latest(spark, data_dir)


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route over the whole history: vehicles, trips, speed summary, last fix."""
    return _routes(spark, data_dir)


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip over the whole history: vehicles, speed summary, GPS points, last fix."""
    return _trips(spark, data_dir)


def route_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route metrics with sketched distinct counts (exact for small routes)."""
    return metrics.route_metrics_approx(flat_reports(spark, data_dir))


def trip_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip metrics with sketched vehicle and GPS-point counts (exact for small trips)."""
    return metrics.trip_metrics_approx(flat_reports(spark, data_dir))


def route_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's route list."""
    return rankings.route_view(_routes(spark, data_dir))


def trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's trip list."""
    return rankings.trip_view(_trips(spark, data_dir))


def report_ages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How long ago each vehicle last reported."""
    return fleet.report_ages(_latest(spark, data_dir), report_clock(spark, as_of))


def located_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose newest report has both coordinates."""
    return fleet.located_vehicles(_latest(spark, data_dir))


# ---------------------------------------------------------------------------
# KPIs
# ---------------------------------------------------------------------------

_STATE_COLUMNS = ["route_id", "trip_id", "vehicle_id", "speed", "seconds_since_update"]


def stopped_vehicles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Located buses whose newest report has speed exactly 0, with their report age."""
    aged = _located_aged(spark, data_dir, as_of)
    return aged.where(F.col("speed") == 0).select(*_STATE_COLUMNS)


def stale_vehicles(spark: SparkSession, data_dir: str, as_of=None,
                   thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Located buses whose newest report is older than ``stale_after`` seconds."""
    aged = _located_aged(spark, data_dir, as_of)
    return aged.where(F.col("seconds_since_update") > thresholds.stale_after).select(*_STATE_COLUMNS)


def fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buses on the map."""
    return fleet.fleet_size(located_vehicles(spark, data_dir))


def stopped_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buses stopped, as the KPI bar shows it."""
    return fleet.stopped_share(located_vehicles(spark, data_dir))


def stale_share(spark: SparkSession, data_dir: str, as_of=None, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Share of buses whose last report is older than ``stale_after``."""
    return fleet.stale_share(_located_aged(spark, data_dir, as_of), thresholds.stale_after)


def route_congestion(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Congested routes out of all routes."""
    return fleet.route_congestion(_routes(spark, data_dir), thresholds.congested_below)


def network_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of route average speeds, one decimal."""
    return fleet.network_speed(_routes(spark, data_dir))


def network_status(spark: SparkSession, data_dir: str, as_of=None, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """The KPI bar as one row."""
    flat = flat_reports(spark, data_dir)
    aged = fleet.with_age(fleet.located_vehicles(latest.vehicle_latest(flat)), report_clock(spark, as_of))
    return fleet.network_status(aged, metrics.route_metrics(flat), thresholds)


def status_summary(spark: SparkSession, data_dir: str, as_of=None, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """The KPI bar's text."""
    return fleet.status_summary(network_status(spark, data_dir, as_of, thresholds))


def feed_of_source(source_file="source_file"):
    """The depot feed of a report: the folder holding its source file."""
    return folder_name(source_file)


def network_status_by_feed(spark: SparkSession, data_dir: str, as_of=None,
                           thresholds: Thresholds = DEFAULT) -> DataFrame:
    """The KPI row of each depot feed from that feed's reports alone (each feed's own
    newest report per vehicle and its own route rows)."""
    flat = flat_reports(spark, data_dir).withColumn("feed", feed_of_source())
    g = ["feed"]
    aged = fleet.with_age(fleet.located_vehicles(latest.vehicle_latest(flat, g), g), report_clock(spark, as_of))
    return fleet.network_status(aged, metrics.route_metrics(flat, g), thresholds, g)


def network_status_per_snapshot(spark: SparkSession, data_dir: str,
                                thresholds: Thresholds = DEFAULT) -> DataFrame:
    """The KPI row as it stood at every poll: each source file's reports alone, with
    ages measured from that file's poll time."""
    flat = flat_reports(spark, data_dir)
    g = ["source_file"]
    located = fleet.located_vehicles(latest.vehicle_latest(flat, g), g)
    aged = fleet.with_age(located, snapshot_time("source_file"))
    status = fleet.network_status(aged, metrics.route_metrics(flat, g), thresholds, g)
    return status.select("source_file", feed_of_source().alias("feed"),
                         snapshot_time("source_file").alias("snapshot_time"),
                         *[c for c in status.columns if c != "source_file"])


def route_metrics_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route metrics of every source file's reports alone, as each poll's refresh
    would have published them.

    Reports are dealt out by file first: no vehicle or trip of a file is counted elsewhere, so
    adding up before the shuffle would only fill memory."""
    return metrics.route_metrics(flat_reports(spark, data_dir).repartition("source_file"), ["source_file"])


# ---------------------------------------------------------------------------
# Lists and rankings
# ---------------------------------------------------------------------------


def route_vehicle_states(spark: SparkSession, data_dir: str, as_of=None,
                         thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Per route: located buses, stopped, stale and long-stopped."""
    return rankings.route_vehicle_states(_located_aged(spark, data_dir, as_of), thresholds)


def route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route picker: distinct routes of located buses with their text-order rank."""
    return rankings.route_list(located_vehicles(spark, data_dir))


def long_stopped(spark: SparkSession, data_dir: str, as_of=None, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """The ten buses stopped longest, by age of their last report."""
    return rankings.long_stopped(_located_aged(spark, data_dir, as_of), thresholds)


def delay_risk_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest trips by average speed."""
    return rankings.delay_risk_trips(trip_view(spark, data_dir))


def route_freshness(spark: SparkSession, data_dir: str, as_of=None, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Per route: youngest report age of its buses, labelled Fresh, Delayed or Stale."""
    return rankings.route_freshness(_located_aged(spark, data_dir, as_of), thresholds)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every located bus."""
    return rankings.map_points(located_vehicles(spark, data_dir))


SELECTED_ROUTE = "U1"
TRIP_SEARCH = "_wk_00000*1[0-4]"
FILTERED_TRIP_SEARCH = "wk_0"


def filter_route_vehicles(spark: SparkSession, data_dir: str, route: str | None = SELECTED_ROUTE) -> DataFrame:
    """Located buses of one selected route (``None``: all routes)."""
    return rankings.filter_route(located_vehicles(spark, data_dir), route)


def filter_route_trips(spark: SparkSession, data_dir: str, route: str | None = SELECTED_ROUTE) -> DataFrame:
    """Trips of one selected route (``None``: all routes)."""
    return rankings.filter_route(trip_view(spark, data_dir), route)


def search_trips(spark: SparkSession, data_dir: str, pattern: str | None = TRIP_SEARCH) -> DataFrame:
    """Trips whose id matches a search regular expression, ignoring case."""
    return rankings.search_trips(trip_view(spark, data_dir), pattern)


def filtered_delay_risk_trips(spark: SparkSession, data_dir: str, route: str | None = SELECTED_ROUTE,
                              pattern: str | None = FILTERED_TRIP_SEARCH) -> DataFrame:
    """The delay-risk list after the route filter and the trip search. The KPIs and the
    long-stopped list are computed before either filter."""
    trips = rankings.search_trips(rankings.filter_route(trip_view(spark, data_dir), route), pattern)
    return rankings.delay_risk_trips(trips)


def route_speed_bands(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Each route's average speed with its map-legend band."""
    return rankings.route_speed_bands(_routes(spark, data_dir), thresholds)


def speed_band_counts(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Located buses per speed band."""
    return rankings.speed_band_counts(located_vehicles(spark, data_dir), thresholds)


def quarantine_invalid_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Split every report into a clean table (flat rows with no violation) and a
    quarantine table (rows with their violations) under ``out_root`` (default: a new
    folder under the checkpoint root); returns the per-source-file counts of both,
    read back from the written tables.

    One pass: the reports are validated once and written with ``partitionBy`` on the
    destination, so ``<out_root>/table=clean`` and ``<out_root>/table=quarantine`` are
    two Parquet tables from a single scan (clean rows carry an empty ``violations``). Each
    task keeps a writer open for both tables; otherwise it would first sort all its rows.
    """
    root = out_root or scratch_path(spark, "quarantine")
    validated = validated_reports(spark, data_dir)
    table = F.when(F.size("violations") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    writers = spark.conf.get(OPEN_WRITERS_CONF)
    spark.conf.set(OPEN_WRITERS_CONF, "2")
    try:
        validated.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(root)
    finally:
        spark.conf.set(OPEN_WRITERS_CONF, writers)
    both = spark.read.parquet(root).select("source_file", (F.col("table") == "clean").alias("_ok"))
    return both.groupBy("source_file").agg(
        F.count_if(F.col("_ok")).alias("valid_reports"),
        F.count_if(~F.col("_ok")).alias("quarantined_reports"))


def clean_reports_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean table written by :func:`quarantine_invalid_reports` (without violations)."""
    return spark.read.parquet(f"{root.rstrip('/')}/table=clean").drop("violations")


def quarantined_reports_table(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written by :func:`quarantine_invalid_reports`."""
    return spark.read.parquet(f"{root.rstrip('/')}/table=quarantine")


def report_json_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report serialised back to the feed's JSON text (``source_file, report``):
    snake_case names, unset fields omitted, the fix time as a string. Parsing ``report``
    with :data:`fleetbeat.schemas.REPORT` gives back the original nested report."""
    reports = vehicle_reports(spark, data_dir)
    nested = F.struct("trip", "vehicle", "position", "timestamp")
    return reports.select("source_file", report_json(nested).alias("report"))
