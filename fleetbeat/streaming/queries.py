"""Streaming versions of the landing jobs.

* :func:`positions` - every report of every landed snapshot as a flat row (stateless,
  append to a Parquet file sink: exactly once across restarts).
* :func:`heartbeat_windows` - reports fetched per feed in 30-second windows of poll
  time, merged into one table (:func:`heartbeat_table`) in which late files still count.
* :func:`network_status_batches` - the KPI row of every snapshot from its own reports,
  with the poll time as the clock; computed per micro-batch in ``foreachBatch``
  because exact distinct counts and top-1-per-vehicle are batch operators.
* :class:`RefreshBatchWriter` - the refresh as a continuous job (see its doc).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.operators import fleet, landing, latest, metrics
from fleetbeat.params import DEFAULT, Thresholds
from fleetbeat.streaming.merged import MergedTable

HEARTBEAT_WINDOW = "30 seconds"

POSITION_COLUMNS = ["feed", "snapshot_time", *schemas.FLAT_COLUMNS, "event_time"]

STATUS_COLUMNS = ["feed", "snapshot_time", "total_buses", "pct_stopped", "pct_stale",
                  "congested_routes", "total_routes", "passenger_risk"]


def positions(files: DataFrame) -> DataFrame:
    """Flat reports of every snapshot file in ``files`` (stream or batch), repeats kept."""
    rows = landing.report_rows(landing.with_reports(landing.snapshots(files)))
    return rows.select(*POSITION_COLUMNS)


def heartbeat_windows(files: DataFrame) -> DataFrame:
    """Snapshots and reports per feed and 30-second window of poll time (epoch-aligned).
    Empty, cut-off and ``[]`` files count as snapshots with 0 reports."""
    snaps = landing.with_reports(landing.snapshots(files))
    counted = snaps.select("feed", "snapshot_time", F.size("reports").cast("bigint").alias("reports"))
    win = (counted.groupBy("feed", F.window("snapshot_time", HEARTBEAT_WINDOW))
           .agg(F.count(F.lit(1)).alias("snapshots"), F.sum("reports").alias("reports")))
    return win.select("feed", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "snapshots", "reports")


def total_heartbeat(counts: DataFrame) -> DataFrame:
    """Adds up the counts of the same feed and window."""
    return counts.groupBy("feed", "window_start", "window_end").agg(
        F.sum("snapshots").alias("snapshots"), F.sum("reports").alias("reports"))


def heartbeat_table(root: str) -> MergedTable:
    """The stored counts. Windows over ten minutes behind the newest poll leave the running
    part hour by hour."""
    return MergedTable(root, "window_start", total_heartbeat)


def network_status_batches(files: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """The KPI row of every snapshot with at least one report, from that snapshot's
    reports alone, with ages measured from its poll time (a batch DataFrame in, e.g.
    one micro-batch)."""
    rows = landing.report_rows(landing.with_reports(landing.snapshots(files)),
                               keep=("feed", "snapshot_time"))
    g = ["feed", "snapshot_time"]
    located = fleet.located_vehicles(latest.vehicle_latest(rows, g), g)
    aged = fleet.with_age(located, F.col("snapshot_time"))
    status = fleet.network_status(aged, metrics.route_metrics(rows, g), thresholds, g)
    return status.select(*STATUS_COLUMNS)
