"""The batch refresh: newest snapshot of each feed to the three published tables.

Steps: list the snapshots, fail if there are none; pick each feed's newest snapshot
that holds reports; parse those files with the explicit schema; derive
``vehicle_latest``, ``route_metrics`` and ``trip_metrics``; publish them as one version, as
Parquet and as one headed CSV each; register them as SQL views.

Vehicles absent from the newest snapshot of their feed disappear from the tables:
each refresh describes the newest polls only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbeat.operators import landing, latest, metrics
from fleetbeat.session import checkpoint_root, scratch_path
from fleetbeat.sources import outputs
from fleetbeat.sources.tables import snapshot_files
from fleetbeat.sources.versions import VersionWriter


def newest_reporting(snaps: DataFrame) -> DataFrame:
    """``feed, path, snapshot_time, complete, reports`` of each feed's newest snapshot that
    holds a report; of equal stamps the smallest path counts.

    Each feed is searched from its newest file back: first the newest file of every feed,
    then, only for feeds without a report so far, the next two, the next four and so on.
    File names alone decide what is read next, each file is parsed once, and the scan is
    told the oldest landing time it needs. Raises
    :class:`~fleetbeat.operators.landing.NoSnapshotError` when there is no snapshot at all.
    """
    checkpoint_root(snaps.sparkSession)
    newest_first = Window.partitionBy("feed").orderBy(F.col("snapshot_time").desc(), "path")
    ranked = (snaps.select("feed", "path", "snapshot_time", F.unix_micros("modification_time").alias("landed"))
              .withColumn("place", F.row_number().over(newest_first)).checkpoint())
    if ranked.isEmpty():
        raise landing.NoSnapshotError("no vehicle_positions_<stamp>.json snapshot found")
    found, left, tried = None, ranked, 0
    while True:
        step = left.where((F.col("place") > tried) & (F.col("place") <= 2 * tried + 1))
        oldest = step.agg(F.min("landed")).first()[0]
        if oldest is None:
            return found
        read = (snaps.where(F.col("modification_time") >= F.timestamp_micros(F.lit(oldest)))
                .join(step.select("path"), "path", "left_semi"))
        hits = (landing.with_reports(read).where(F.size("reports") > 0)
                .withColumn("place", F.row_number().over(newest_first)).where("place = 1")
                .select("feed", "path", "snapshot_time", "complete", "reports").checkpoint())
        found = hits if found is None else found.unionByName(hits)
        left, tried = left.join(hits.select("feed"), "feed", "left_anti"), 2 * tried + 1


def reporting_input(files: DataFrame) -> DataFrame:
    """Flat reports of each feed's newest snapshot with at least one report:
    ``feed, snapshot_time, path``, the ten flat names and ``event_time``."""
    return landing.report_rows(newest_reporting(landing.snapshots(files)))


def refresh_tables(flat: DataFrame) -> dict[str, DataFrame]:
    """The three published tables over flat reports (union of the chosen snapshots)."""
    return {
        "vehicle_latest": latest.vehicle_latest(flat),
        "route_metrics": metrics.route_metrics(flat),
        "trip_metrics": metrics.trip_metrics(flat),
    }


def refresh(spark: SparkSession, files: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Run one refresh of ``files`` into ``out_root`` and return the published tables.

    The chosen reports are kept in the session's checkpoint folder, so the three tables and
    six writes do not re-read the landing folder. When no snapshot holds a report, nothing is
    published and empty tables return.
    """
    flat = reporting_input(files)
    if flat.isEmpty():
        return refresh_tables(flat)
    writer = VersionWriter(outputs.versions_root(out_root))
    version = writer.begin(spark)
    outputs.publish_tables(refresh_tables(flat), version)
    writer.finish(spark, version)
    return outputs.register_tables(spark, out_root)


def _refresh_of(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return refresh(spark, snapshot_files(spark, data_dir), scratch_path(spark, "refresh"))


def refresh_vehicle_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh over ``<data_dir>/snapshot_files`` into a new output folder under
    the checkpoint root; return the published ``vehicle_latest``."""
    return _refresh_of(spark, data_dir)["vehicle_latest"]


def refresh_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`refresh_vehicle_latest`; returns the published ``route_metrics``."""
    return _refresh_of(spark, data_dir)["route_metrics"]


def refresh_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`refresh_vehicle_latest`; returns the published ``trip_metrics``."""
    return _refresh_of(spark, data_dir)["trip_metrics"]
