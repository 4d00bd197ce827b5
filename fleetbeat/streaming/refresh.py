"""The refresh as a continuous job.

Watch the landing folder; on every tick (30 seconds by default) take the files that
landed since the last tick, find each feed's newest snapshot holding reports among
them, and publish it when it is newer than what the feed has published. An older or
empty snapshot arriving later never replaces a published one. Vehicles absent from
a feed's newest snapshot disappear, as in the batch refresh.

Each changed tick makes one version (see :mod:`fleetbeat.sources.versions`) that holds
``vehicle_latest``, ``route_metrics`` and ``trip_metrics`` (Parquet and one headed CSV each)
and the reports that they were built from. Readers switch to all of it at once, and the next
tick starts from it. The stream's checkpoint records which files were handed out, so after a
restart no file is lost or processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.operators import landing
from fleetbeat.operators.ordering import max_before
from fleetbeat.plans.refresh import refresh_tables
from fleetbeat.session import checkpoint_root
from fleetbeat.sources import outputs
from fleetbeat.sources.versions import VersionWriter, newest_version
from fleetbeat.streaming.merged import MergedTable

TICK_SECONDS = 30
# A feed's changes are put in order a day at a time.
BUCKET_SECONDS = 86_400

VERSION_LOG = ("tick timestamp, feeds bigint, oldest_snapshot timestamp, newest_snapshot timestamp, vehicles bigint, "
               "routes bigint, trips bigint, written bigint")


class RefreshBatchWriter:
    """``foreachBatch`` function keeping each feed's newest reporting snapshot published.

    Every batch's files are parsed once. With ``log_versions`` it also notes what the version
    of every tick held (see :func:`version_contents`), before that version can be read.
    """

    def __init__(self, out_root: str, log_versions: bool = False):
        self.versions = VersionWriter(outputs.versions_root(out_root))
        self.log = version_log(out_root) if log_versions else None

    def __call__(self, batch_files: DataFrame, batch_id: int) -> None:
        spark = batch_files.sparkSession
        checkpoint_root(spark)
        landed = first_of_tick(with_tick(landing.with_reports(landing.snapshots(batch_files)).where(F.size("reports") > 0))
                               .select("feed", "tick", "snapshot_time", "path", "reports")).checkpoint()
        number, previous = newest_version(spark, self.versions.root)
        held = spark.read.parquet(f"{previous}/current") if previous else landing.report_rows(landed.limit(0))
        shown = newly_shown(landed.drop("reports"), held.select("feed", "snapshot_time", "path").distinct()).checkpoint()
        if shown.where("tick is not null").isEmpty():
            return
        if self.log:
            reports = landing.report_rows(landed.join(shown.select("path"), "path", "left_semi"))
            rows = version_contents(shown, held.unionByName(reports))
            self.log.add(rows.withColumn("written", F.lit(number + 1).cast("bigint")), batch_id)
        winners = landed.join(shown.where("tick is not null and until is null").select("path"), "path", "left_semi")
        current = held.join(winners.select("feed"), "feed", "left_anti").unionByName(landing.report_rows(winners))
        version = self.versions.begin(spark)
        current.write.parquet(f"{version}/current")
        outputs.publish_tables(refresh_tables(spark.read.parquet(f"{version}/current")), version)
        self.versions.finish(spark, version)


def newly_shown(landed: DataFrame, held: DataFrame) -> DataFrame:
    """When each snapshot was the published one of its feed: ``feed, path, snapshot_time, tick,
    until`` (the tick of the next one, NULL for the last).

    ``landed`` holds the best snapshot per feed and tick, ``held`` what was published before
    (its tick is NULL). A snapshot is published if it is newer than all before it; of equal
    stamps the smallest path is the newer one.
    """
    by_age, by_tick = Window.partitionBy("feed").orderBy("snapshot_time", F.desc("path")), Window.partitionBy("feed").orderBy("tick")
    before = by_tick.rowsBetween(Window.unboundedPreceding, -1)
    every = landed.unionByName(held.withColumn("tick", F.lit(None).cast("timestamp")))
    return (every.withColumn("age", F.dense_rank().over(by_age)).withColumn("newest", F.max("age").over(before))
            .where("newest is null or age > newest").withColumn("until", F.lead("tick").over(by_tick))
            .select("feed", "path", "snapshot_time", "tick", "until"))


def version_contents(shown: DataFrame, reports: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """What the version of every tick with a change holds: ``tick, feeds, oldest_snapshot,
    newest_snapshot`` and the rows of its tables, ``vehicles, routes, trips``. ``reports`` are
    the flat reports of the snapshots in ``shown``."""
    ticks = shown.where("tick is not null").select("tick").distinct()
    ends = ticks.agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
    step = F.expr(f"interval {tick_seconds} seconds")
    holdings = (shown.join(F.broadcast(ends))  # one row
                .withColumn("start", F.coalesce("tick", "first")).withColumn("stop", F.coalesce(F.col("until") - step, "last"))
                .where("start <= stop").select("path", F.explode(F.sequence("start", "stop", step)).alias("tick"))
                .join(ticks, "tick"))
    rows = lambda *names: F.count_distinct(F.struct(*names))  # NULL ids are a row of their own
    return holdings.join(reports, "path").groupBy("tick").agg(
        F.count_distinct("feed").alias("feeds"), F.min("snapshot_time").alias("oldest_snapshot"),
        F.max("snapshot_time").alias("newest_snapshot"), rows("vehicle_id").alias("vehicles"), rows("route_id").alias("routes"),
        rows("trip_id", "route_id", "trip_start_time", "trip_start_date").alias("trips"))


def version_log(out_root: str) -> MergedTable:
    """The log of published versions. A tick whose files came in two batches was published
    twice: what it held in the end counts."""
    def last(rows: DataFrame) -> DataFrame:
        return rows.groupBy("tick").agg(F.max_by(F.struct(*rows.columns), "written").alias("row")).select("row.*")

    return MergedTable(f"{out_root.rstrip('/')}/version_log", "tick", last, repeatable=True)


def with_tick(snaps: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Adds the tick at which a landed snapshot is seen first."""
    number = F.ceil(F.unix_micros("modification_time") / (tick_seconds * 1e6))
    return snaps.withColumn("tick", F.timestamp_seconds(number * tick_seconds))


def tick_candidates(files: DataFrame) -> DataFrame:
    """What the files of one micro-batch could publish: for each feed and tick the newest
    snapshot with reports that landed since the tick before. Of equal stamps the smallest
    path counts. Columns: ``feed, tick, snapshot_time, path, reports, vehicles``."""
    ids = F.transform("reports", lambda r: r["vehicle"]["id"])
    usable = (with_tick(landing.with_reports(landing.snapshots(files)).where(F.size("reports") > 0))
              .select("feed", "tick", "snapshot_time", "path", F.size("reports").cast("bigint").alias("reports"),
                      F.size(F.array_distinct(F.array_compact(ids))).cast("bigint").alias("vehicles")))
    return first_of_tick(usable)


def first_of_tick(candidates: DataFrame) -> DataFrame:
    """The candidate that a feed's tick publishes."""
    order = Window.partitionBy("feed", "tick").orderBy(F.col("snapshot_time").desc(), "path")
    return candidates.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def tick_log(candidates: DataFrame) -> DataFrame:
    """When each feed's published snapshot changed: ``feed, tick, snapshot_time, reports,
    vehicles, age_seconds`` (at the tick) and ``shown_seconds`` (until the next change, NULL
    for the last).

    A tick publishes its candidate only if no earlier tick had a newer one. Micro-batches may
    split a tick or come late: the log is worked out from all their candidates.
    """
    best = first_of_tick(candidates).withColumn("t", F.unix_seconds("tick"))
    newest = max_before(best, ["feed"], "t", "snapshot_time", "newest", bucket_micros=BUCKET_SECONDS)
    ties = newest.where("newest is null or snapshot_time >= newest")
    # The smallest path published so far under the same stamp.
    order = Window.partitionBy("feed", "snapshot_time").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    shown = ties.withColumn("_path", F.min("path").over(order)).where("_path is null or path < _path")
    changes = max_before(shown, ["feed"], -F.col("t"), -F.col("t"), "next", bucket_micros=BUCKET_SECONDS)
    return changes.select("feed", "tick", "snapshot_time", "reports", "vehicles",
                          (F.col("t") - F.unix_seconds("snapshot_time")).alias("age_seconds"),
                          (-F.col("next") - F.col("t")).alias("shown_seconds"))


class TickLogWriter:
    """``foreachBatch`` function that refreshes the published tables and keeps the best
    snapshot of each feed and tick, from which :func:`tick_log` works out what was shown."""

    def __init__(self, out_root: str, log_versions: bool = False):
        self.log = MergedTable(f"{out_root.rstrip('/')}/ticks", "tick", first_of_tick, repeatable=True)
        self.refresh = RefreshBatchWriter(out_root, log_versions)

    def __call__(self, batch_files: DataFrame, batch_id: int) -> None:
        self.log.add(tick_candidates(batch_files), batch_id)
        self.refresh(batch_files, batch_id)


def start_refresh(files_stream: DataFrame, out_root: str, checkpoint: str, trigger: str = "30 seconds"):
    """Start the continuous refresh of ``files_stream`` (a landed-files stream) into
    ``out_root``, ticking every ``trigger`` and logging what each tick showed and what each
    version held (see :func:`tick_log`, :func:`version_log`). Returns the running query."""
    return (files_stream.writeStream.foreachBatch(TickLogWriter(out_root, log_versions=True))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())
