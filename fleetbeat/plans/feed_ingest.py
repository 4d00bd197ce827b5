"""Ingest: raw protobuf feed messages to position reports and landed JSON snapshots.

``decode_feed`` summarises each payload; ``ingest_feed_payloads`` gives one flat report
per vehicle entity (bad payloads as error rows); ``land_json_snapshots`` writes one
JSON array per decoded payload and reports what each landed file holds.

Landed layout (Spark's partitioned text writer, so task retries and executor loss
never leave half-written snapshots): ``<root>/feed=<feed>/snapshot=vehicle_positions_
<stamp>.json/part-*.txt``, one file holding one JSON array line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.functions.json import snapshot_json, snapshot_reports
from fleetbeat.functions.paths import folder_name, snapshot_feed, snapshot_stamp_text, snapshot_time
from fleetbeat.operators.flatten import flat_columns
from fleetbeat.session import checkpoint_root, scratch_path
from fleetbeat.sources.gtfs_realtime import decode_payloads
from fleetbeat.sources.tables import feed_payloads

INGEST_COLUMNS = ["path", *schemas.FLAT_COLUMNS, "timestamp", "error"]


def feed_summary(decoded: DataFrame) -> DataFrame:
    """Per payload: header version and time, entity counts by kind, decode error."""
    return decoded.select("path", "version", "header_time", "entities", "vehicles", "trip_updates",
                          "alerts", "error")


def payload_reports(decoded: DataFrame) -> DataFrame:
    """One flat row per vehicle entity, plus one error row per undecodable payload.
    ``timestamp`` stays the fix time as decimal text, as the feed sends it."""
    good = (decoded.where(F.col("error").isNull())
            .select("path", F.explode("reports").alias("r"))
            .select("path", *flat_columns("r."), F.col("r.timestamp").alias("timestamp"),
                    F.lit(None).cast("string").alias("error")))
    bad = decoded.where(F.col("error").isNotNull()).select(
        "path", *[F.lit(None).cast(schemas.REPORT[f.split(".")[0]].dataType[f.split(".")[1]].dataType).alias(n)
                  for n, f in schemas.FLAT_SOURCES.items()],
        F.lit(None).cast("string").alias("timestamp"), "error")
    return good.unionByName(bad).select(*INGEST_COLUMNS)


def land_snapshots(decoded: DataFrame, root: str) -> str:
    """Write one JSON array (``[]`` for no vehicles) per decoded payload under
    ``<root>/feed=<feed>/snapshot=vehicle_positions_<stamp>.json``. Partitions already
    present for other payloads are kept (dynamic partition overwrite)."""
    stamp = snapshot_stamp_text("path", "pb")
    out = (decoded.where(F.col("error").isNull() & stamp.isNotNull())
           .select(folder_name("path").alias("feed"),
                   F.concat(F.lit("vehicle_positions_"), stamp, F.lit(".json")).alias("snapshot"),
                   snapshot_json(F.coalesce("reports", F.array())).alias("value")))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "snapshot").text(root))
    return root


def alert_showings(decoded: DataFrame) -> DataFrame:
    """When each feed showed each service alert: ``feed, header, cause, effect, first_seen,
    last_seen, polls, withdrawn_at``.

    A showing is an unbroken series of the feed's valid payloads with the alert. It was
    withdrawn at the feed's next poll, or not yet (NULL) if there is none. Payloads are
    numbered by feed without their contents, so even years of polls are little to sort.
    """
    polls = (decoded.where(F.col("error").isNull())
             .select(snapshot_feed("path", "pb").alias("feed"), snapshot_time("path", "pb").alias("poll"), "path", "service_alerts")
             .where("feed is not null and poll is not null"))
    by_time = Window.partitionBy("feed").orderBy("poll", "path")
    later = Window.partitionBy("feed").orderBy(F.unix_micros("poll")).rangeBetween(1, Window.unboundedFollowing)
    numbered = polls.select("path", "feed", "poll", F.row_number().over(by_time).alias("n"), F.min("poll").over(later).alias("next"))
    alert = ["feed", "header", "cause", "effect"]
    shown = (polls.select("path", F.explode(F.array_distinct("service_alerts")).alias("alert")).select("path", "alert.*")
             .join(numbered, "path"))
    in_alert = Window.partitionBy(*alert).orderBy("n")
    return (shown.withColumn("series", F.col("n") - F.row_number().over(in_alert)).groupBy(*alert, "series")
            .agg(F.min("poll").alias("first_seen"), F.max("poll").alias("last_seen"), F.count(F.lit(1)).alias("polls"),
                 F.max_by("next", "n").alias("withdrawn_at")).drop("series"))


def landed_texts(spark: SparkSession, root: str) -> DataFrame:
    """``value, feed, snapshot`` of every landed file. The folder names stay text: without a
    schema, a feed named ``0008`` would be read as the number 8."""
    return spark.read.schema("value string, feed string, snapshot string").option("wholetext", "true").text(root)


def read_landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed snapshots read back as landed files: ``path`` (``<root>/<feed>/<snapshot>``),
    ``modification_time``, ``length``, ``content`` - the shape every landing operator takes."""
    t = landed_texts(spark, root)
    return t.select(
        F.concat_ws("/", F.lit(root.rstrip("/")), F.col("feed"), F.col("snapshot")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return decode_payloads(feed_payloads(spark, data_dir)).checkpoint(eager=True)


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and entity counts of every payload in ``<data_dir>/feed_payloads``."""
    return feed_summary(decode_payloads(feed_payloads(spark, data_dir)))


def ingest_feed_payloads(spark: SparkSession, data_dir: str, landing_root: str | None = None) -> DataFrame:
    """Decode every payload, land each decoded one as a JSON snapshot (under
    ``landing_root``, default a new folder under the checkpoint root) and return one
    flat row per vehicle entity plus one error row per undecodable payload.

    Payloads are decoded once: the decoded table is checkpointed and both the landing
    and the returned rows read it.
    """
    decoded = _decoded(spark, data_dir)
    land_snapshots(decoded, landing_root or scratch_path(spark, "landed"))
    return payload_reports(decoded)


def land_json_snapshots(spark: SparkSession, data_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land each decoded payload as one JSON array snapshot and return, read back from
    the landed files, ``feed, snapshot_name, reports`` (reports each file holds)."""
    root = landing_root or scratch_path(spark, "landed")
    land_snapshots(decode_payloads(feed_payloads(spark, data_dir)), root)
    return landed_texts(spark, root).select("feed", F.col("snapshot").alias("snapshot_name"),
                         F.size(snapshot_reports("value")).cast("bigint").alias("reports"))


def service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every showing of a service alert in ``<data_dir>/feed_payloads``."""
    return alert_showings(_decoded(spark, data_dir))
