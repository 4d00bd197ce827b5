"""Jobs over the landing folder of JSON snapshots (the ``snapshot_files`` table) and the
poller host's log (the ``poller_log`` table).

The folder may also be read directly from storage with
:func:`fleetbeat.sources.landing.read_landing_folder`; every operator takes the same
``path, modification_time, length, content`` frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.operators import landing, poller_log
from fleetbeat.sources import tables
from fleetbeat.sources.tables import snapshot_files


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.snapshots(snapshot_files(spark, data_dir))


def require_snapshots(snaps: DataFrame, where: str = "") -> DataFrame:
    """Fail clearly when there is no snapshot file at all (a cheap one-row probe)."""
    if snaps.select("path").isEmpty():
        raise landing.NoSnapshotError(f"no vehicle_positions_<stamp>.json snapshot found {where}".strip())
    return snaps


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its feed, poll stamp and the stamp rebuilt from it."""
    return landing.snapshot_catalog(snapshot_files(spark, data_dir))


def feed_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports fetched per poll for every feed, empty polls as zero."""
    return landing.feed_heartbeat(_snaps(spark, data_dir))


def latest_snapshot_by_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's newest snapshot file by the stamp in its name; fails when the folder
    holds no snapshot."""
    snaps = require_snapshots(_snaps(spark, data_dir), f"in {data_dir}")
    return landing.latest_snapshot_by_stamp(snaps)


def latest_snapshot_by_mtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's most recently landed snapshot file."""
    return landing.latest_snapshot_by_mtime(_snaps(spark, data_dir))


def read_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole landing folder as one flat table of reports with feed and poll time,
    parsed with one explicit schema."""
    return landing.report_rows(landing.with_reports(_snaps(spark, data_dir)))


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that landed after a newer poll of the same feed."""
    return landing.late_snapshots(_snaps(spark, data_dir))


def duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls landed twice with identical content."""
    return landing.duplicate_snapshots(_snaps(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed polls: consecutive snapshots of a feed more than 45 seconds apart."""
    return landing.poll_gaps(_snaps(spark, data_dir))


def fetched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poller's own count of vehicles fetched per poll, from its log lines."""
    return poller_log.fetched_counts(tables.poller_log(spark, data_dir))


def poll_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poller errors per host, UTC hour and error kind."""
    return poller_log.poll_error_counts(tables.poller_log(spark, data_dir))


def fetched_vs_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged poll's fetched count against the reports of the file it uploaded."""
    return poller_log.fetched_vs_landed(tables.poller_log(spark, data_dir),
                                        landing.feed_heartbeat(_snaps(spark, data_dir)))
