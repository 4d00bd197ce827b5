"""Compacting the landing folder's small JSON files into one archive of reports.

Layout under the archive's root, one folder per run in each table:

* ``reports/run=<id>/feed=<feed>/hour=<YYYYMMDDTHH>``: every report, its known fields as
  columns and its whole JSON text in ``report``;
* ``quarantine/run=<id>``: ``feed, path`` of files that are not one complete JSON array;
* ``files/run=<id>``: every file seen, with its number of reports.

``files`` is written last, and only runs listed there count. So a run that broke off leaves
nothing visible, and the next one takes its files again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat import schemas
from fleetbeat.functions.json import snapshot_texts
from fleetbeat.functions.times import snapshot_stamp
from fleetbeat.operators import landing
from fleetbeat.operators.flatten import flatten_reports
from fleetbeat.operators.poller_log import utc_hour
from fleetbeat.session import scratch_path
from fleetbeat.sources.tables import snapshot_files

FILES = "run string, feed string, path string, snapshot_time timestamp, complete boolean, reports bigint"
QUARANTINE = "run string, feed string, path string"
REPORTS = T.StructType([*[T.StructField(name, T.StringType()) for name in ("run", "feed", "hour", "path", "report")],
                        T.StructField("snapshot_time", T.TimestampType()), *schemas.REPORT])


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def archived_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file in the archive: ``run, feed, path, snapshot_time, complete, reports``."""
    return _stored(spark, f"{root}/files", FILES)


def archived_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every archived report of finished runs, with all its fields."""
    runs = archived_files(spark, root).select("run").distinct()
    return _stored(spark, f"{root}/reports", REPORTS).join(runs, "run", "left_semi")


def broken_files(spark: SparkSession, root: str) -> DataFrame:
    """``run, feed, path`` of the files set aside because they don't hold one complete array."""
    runs = archived_files(spark, root).select("run").distinct()
    return _stored(spark, f"{root}/quarantine", QUARANTINE).join(runs, "run", "left_semi")


def flat_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive as flat rows, the same as reading all its snapshots again."""
    return flatten_reports(archived_reports(spark, root), keep=["feed", "snapshot_time", "path"])


def archive_snapshots(snaps: DataFrame, root: str) -> None:
    """Adds the snapshots that the archive in ``root`` doesn't have yet.

    Reports are gathered by feed and hour before they are written: small groups share a
    task, and an hour with very many reports is split over several.
    """
    spark = snaps.sparkSession
    new = snaps.join(archived_files(spark, root).select("path"), "path", "left_anti")
    if new.select("path").isEmpty():
        return
    run = f"run={uuid.uuid4().hex}"
    read = landing.with_reports(new)
    both = F.explode(F.arrays_zip(F.col("reports").alias("known"), snapshot_texts("content").alias("report")))
    rows = (read.select("feed", F.substring(snapshot_stamp("snapshot_time"), 1, 11).alias("hour"), "path", "snapshot_time",
                        both.alias("r")).select("feed", "hour", "path", "snapshot_time", "r.known.*", "r.report"))
    rows.hint("rebalance", "feed", "hour").write.partitionBy("feed", "hour").parquet(f"{root}/reports/{run}")
    files = read.select("feed", "path", "snapshot_time", "complete", F.size("reports").cast("bigint").alias("reports"))
    files = files.checkpoint()
    files.where("not complete").select("feed", "path").write.parquet(f"{root}/quarantine/{run}")
    files.write.parquet(f"{root}/files/{run}")


def archive_summary(files: DataFrame) -> DataFrame:
    """Per feed and hour of polls: ``snapshots``, how many were ``empty`` or ``broken``, and the
    ``reports`` archived."""
    return files.groupBy("feed", utc_hour("snapshot_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(F.expr("complete and reports = 0")).alias("empty"),
        F.count_if(~F.col("complete")).alias("broken"), F.sum("reports").alias("reports"))


def archive_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archives the landing folder in ``root`` (default: a new folder under the checkpoint
    root) and accounts for every snapshot in it."""
    root = root or scratch_path(spark, "archive")
    archive_snapshots(landing.snapshots(snapshot_files(spark, data_dir)), root)
    return archive_summary(archived_files(spark, root))
