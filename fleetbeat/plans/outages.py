"""When a feed delivered no usable positions, and what its poller complained about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.functions.times import as_of_literal
from fleetbeat.operators import landing
from fleetbeat.operators.ordering import max_before
from fleetbeat.operators.poller_log import SHIPPING_SECONDS, error_lines, upload_paths
from fleetbeat.session import checkpoint_root, report_clock
from fleetbeat.sources.tables import poller_log, snapshot_files

OUTAGE_ABOVE_SECONDS = 45


def usable_gaps(snaps: DataFrame, as_of, above_seconds: int = OUTAGE_ABOVE_SECONDS) -> DataFrame:
    """Stretches of more than ``above_seconds`` without a snapshot that holds reports, from one
    such snapshot to the next, or from the last one to ``as_of`` (``ongoing``).

    ``snaps``: ``feed, snapshot_time, complete, usable``. Output: ``feed, outage_start,
    outage_end, outage_seconds, ongoing`` and how many ``empty_polls`` and ``broken_polls``
    lie inside.
    """
    clock = as_of_literal(as_of)
    polls = snaps.withColumn("t", F.unix_micros("snapshot_time"))
    times = polls.where("usable").select("feed", "snapshot_time", "t").distinct()
    ended = (max_before(times, ["feed"], "t", "snapshot_time", "outage_start").where("outage_start is not null")
             .select("feed", "outage_start", F.col("snapshot_time").alias("outage_end"), F.lit(False).alias("ongoing")))
    open_ = (times.groupBy("feed").agg(F.max("snapshot_time").alias("outage_start"))
             .select("feed", "outage_start", clock.alias("outage_end"), F.lit(True).alias("ongoing")))
    seconds = F.unix_seconds("outage_end") - F.unix_seconds("outage_start")
    gaps = ended.unionByName(open_).withColumn("outage_seconds", seconds).where(F.col("outage_seconds") > above_seconds)
    # A poll without reports belongs to the gap that the last usable one before it opened.
    lost = (max_before(polls, ["feed"], "t", "snapshot_time", "outage_start", inclusive=True, counts=F.col("usable"))
            .where(~F.col("usable") & (F.col("outage_start") < F.col("snapshot_time")))
            .join(open_.select("feed", F.col("outage_start").alias("last_usable")), "feed")
            .where((F.col("outage_start") < F.col("last_usable")) | (F.col("snapshot_time") < clock))
            .groupBy("feed", "outage_start")
            .agg(F.count_if("complete").alias("empty_polls"), F.count_if(~F.col("complete")).alias("broken_polls")))
    return (gaps.join(lost, ["feed", "outage_start"], "left")
            .select("feed", "outage_start", "outage_end", "outage_seconds", "ongoing",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("empty_polls", "broken_polls")]))


def logged_errors(log: DataFrame, snaps: DataFrame) -> DataFrame:
    """``feed, log_time, kind`` of every error line of the hosts that upload a feed's
    snapshots (``feed, path``), without lines that the log agent shipped twice."""
    errors = error_lines(log)
    again = errors.select("log_stream", "message", (F.col("log_time") + F.expr(f"interval {SHIPPING_SECONDS} seconds"))
                          .alias("log_time")).distinct()
    hosts = upload_paths(log).join(snaps.select("path", "feed"), "path").select("log_stream", "feed").distinct()
    return (errors.join(again, ["log_stream", "message", "log_time"], "left_anti").join(hosts, "log_stream")
            .select("feed", "log_time", "kind"))


def with_errors(outages: DataFrame, errors: DataFrame) -> DataFrame:
    """Adds ``errors``: the distinct kinds logged after an outage's start and up to its end.

    Outages of a feed don't overlap, so the only one that can hold an error is the last to
    start before it: a running maximum finds it, and no error is compared with every outage.
    """
    starts = outages.select("feed", F.unix_micros("outage_start").alias("at"),
                            F.struct("outage_start", "outage_end").alias("outage"))
    events = starts.unionByName(errors.select("feed", F.unix_micros("log_time").alias("at"), "log_time", "kind"),
                                allowMissingColumns=True)
    held = (max_before(events, ["feed"], "at", "outage", "last", counts=F.col("outage").isNotNull())
            .where(F.col("kind").isNotNull() & (F.col("log_time") <= F.col("last.outage_end")))
            .groupBy("feed", F.col("last.outage_start").alias("outage_start"))
            .agg(F.array_sort(F.collect_set("kind")).alias("errors")))
    return (outages.join(held, ["feed", "outage_start"], "left")
            .withColumn("errors", F.coalesce("errors", F.array().cast("array<string>"))))


def feed_outages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every outage of every feed in the landing folder, with the errors logged meanwhile."""
    checkpoint_root(spark)
    snaps = (landing.with_reports(landing.snapshots(snapshot_files(spark, data_dir)))
             .select("feed", "path", "snapshot_time", "complete", (F.size("reports") > 0).alias("usable")).checkpoint())
    errors = logged_errors(poller_log(spark, data_dir), snaps)
    return with_errors(usable_gaps(snaps, report_clock(spark, as_of)), errors)
