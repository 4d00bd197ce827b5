"""Reading and writing a landing folder of JSON snapshots on storage.

A landed file is read as ``path, modification_time, length, content`` - the same
shape as the ``snapshot_files`` table - so every landing operator applies to either.
Writing groups reports by feed and poll into one JSON array per poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.functions.json import snapshot_json
from fleetbeat.functions.paths import snapshot_feed, snapshot_time
from fleetbeat.functions.times import snapshot_stamp
from fleetbeat.operators.flatten import flatten_reports


def read_landing_folder(spark: SparkSession, folder: str, path_glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` (recursively) as a landed-files frame.

    ``binaryFile`` lists and reads files in parallel; only the columns a job selects
    are read (a listing-only job never loads ``content``). Zero-byte files are
    skipped by Spark's file sources.
    """
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if path_glob:
        r = r.option("pathGlobFilter", path_glob)
    return r.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length",
        F.col("content").cast("string").alias("content"))


def write_snapshots(reports: DataFrame, root: str, feed: str = "feed", poll_time: str = "snapshot_time") -> str:
    """Land nested reports (``trip, vehicle, position, timestamp`` plus ``feed`` and the
    poll time) as one JSON array per poll under
    ``<root>/feed=<feed>/snapshot=vehicle_positions_<stamp>.json``.

    The reports of one poll are gathered with ``collect_list``: a group is one
    snapshot, bounded by the vehicles of one feed, never the history. Polls already
    landed for other stamps are kept (dynamic partition overwrite).
    """
    report = F.struct("trip", "vehicle", "position", "timestamp")
    polls = reports.groupBy(feed, poll_time).agg(F.collect_list(report).alias("reports"))
    out = polls.select(
        F.col(feed).alias("feed"),
        F.concat(F.lit("vehicle_positions_"), snapshot_stamp(poll_time), F.lit(".json")).alias("snapshot"),
        snapshot_json("reports").alias("value"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "snapshot").text(root))
    return root


def read_snapshot_reports(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files (a file, a folder or a glob) read with Spark's JSON reader: one
    row per array element, with one explicit schema (no inference, so a field absent
    from every report is a NULL column and an empty poll is simply no rows).

    Output: ``feed, snapshot_time, path``, the ten flat names and ``event_time``.
    Malformed files (cut off mid-array) are dropped whole rather than becoming an
    all-NULL report. The strict reading - only complete JSON arrays count - is
    :func:`read_landing_folder` followed by the landing operators.
    """
    raw = (spark.read.schema(schemas.REPORT)
           .option("multiLine", "true").option("mode", "DROPMALFORMED")
           .option("recursiveFileLookup", "true").json(path)
           .withColumn("path", F.col("_metadata.file_path")))
    snaps = raw.withColumn("feed", snapshot_feed("path")).withColumn("snapshot_time", snapshot_time("path"))
    return flatten_reports(snaps.where(F.col("snapshot_time").isNotNull()),
                           keep=["feed", "snapshot_time", "path"])
