"""Operators over the poller host's shipped log lines.

The poller logs, per successful poll, ``[INFO] Vehicles fetched: N``, ``[INFO] Saved
locally: /tmp/<file>`` and ``[INFO] Uploaded to: <path>``; failures log a traceback
line and an error line. The launcher logs ``Latest GTFS file: <file>`` and the
submitted step. Lines carry no time of their own: ``log_time`` is when the log agent
shipped its batch, and a batch is sometimes shipped twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions.paths import folder_name
from fleetbeat.functions.times import stamp_time
from fleetbeat.operators.ordering import max_before

POLLER_GROUP = "/transit/poller"
LAUNCHER_GROUP = "/transit/launcher"
# The log agent ships lines in batches this far apart.
SHIPPING_SECONDS = 15
TRACEBACK_LINE = "Traceback (most recent call last):"

FETCHED_REGEX = r"^\[INFO\] Vehicles fetched: ([0-9]+)\z"
SAVED_REGEX = r"^\[INFO\] Saved locally: .*?([^/]+)\z"
UPLOADED_REGEX = r"^\[INFO\] Uploaded to: (.+)\z"
PICKED_REGEX = r"^Latest GTFS file: (.+)\z"
STAMP_IN_NAME_REGEX = r"^vehicle_positions_([0-9]{8}T[0-9]{6}Z)\.json\z"


def _extract(regex: str, group: int = 1):
    v = F.regexp_extract("message", regex, group)
    return F.when(F.col("message").rlike(regex), v)


def fetched_counts(log: DataFrame) -> DataFrame:
    """One row per line that is exactly ``[INFO] Vehicles fetched: N``: ``log_stream,
    log_time, vehicles``. Lines shipped twice give two rows."""
    n = _extract(FETCHED_REGEX).try_cast("bigint")
    return (log.select("log_stream", "log_time", n.alias("vehicles"))
            .where(F.col("vehicles").isNotNull()))


def utc_hour(ts) -> "F.Column":
    """The UTC hour holding ``ts``, whatever the session time zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def error_lines(log: DataFrame) -> DataFrame:
    """The poller's error lines with their ``kind``, the text before the first ``:``. INFO
    lines and traceback headers are not errors."""
    msg = F.col("message")
    errors = log.where((F.col("log_group") == POLLER_GROUP) & ~msg.startswith("[INFO]")
                       & (msg != TRACEBACK_LINE))
    return errors.withColumn("kind", F.substring_index(msg, ":", 1))


def poll_error_counts(log: DataFrame) -> DataFrame:
    """Poller error lines per host, UTC hour and error kind, repeats included."""
    return (error_lines(log).groupBy("log_stream", utc_hour("log_time").alias("hour"), "kind")
            .agg(F.count(F.lit(1)).alias("lines")))


def upload_paths(log: DataFrame) -> DataFrame:
    """``log_stream, path``: the files that each host says it uploaded."""
    return log.select("log_stream", _extract(UPLOADED_REGEX).alias("path")).where(F.col("path").isNotNull())


def without_repeats(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``lines`` without those that the agent shipped a second time, in the same batch or
    the next. Of equal lines in a row of batches every other one is a repeat, as the poller
    writes a line at most every second batch."""
    same = Window.partitionBy(*keys).orderBy("log_time")
    gap = F.unix_seconds("log_time") - F.unix_seconds(F.lag("log_time").over(same))
    runs = (lines.distinct().withColumn("_first", F.coalesce(gap > SHIPPING_SECONDS, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_first").over(same)))
    place = F.row_number().over(Window.partitionBy(*keys, "_run").orderBy("log_time"))
    return runs.withColumn("_place", place).where("_place % 2 = 1").drop("_first", "_run", "_place")


def poll_records(log: DataFrame) -> DataFrame:
    """One row per logged poll: ``log_stream, log_time, file_name, snapshot_time,
    uploaded_path, vehicles``.

    A poll is known by the file its "Saved locally" line names and keeps that line's first
    shipment. ``vehicles`` is the count shipped with it; NULL if there is none, or if
    several polls went out in one batch with different counts.
    """
    lines = log.where(F.col("log_group") == POLLER_GROUP).select(
        "log_stream", "log_time",
        _extract(FETCHED_REGEX).try_cast("bigint").alias("vehicles"),
        _extract(SAVED_REGEX).alias("file_name"),
        _extract(UPLOADED_REGEX).alias("uploaded_path"))
    saved = lines.where("file_name is not null").groupBy("log_stream", "file_name").agg(F.min("log_time").alias("log_time"))
    uploads = (lines.where("uploaded_path is not null")
               .groupBy("log_stream", F.regexp_extract("uploaded_path", r"([^/]+)$", 1).alias("file_name"))
               .agg(F.min("uploaded_path").alias("uploaded_path")))
    fetched = without_repeats(lines.where("vehicles is not null").select("log_stream", "log_time", "vehicles"),
                              ["log_stream", "vehicles"])
    counts = fetched.groupBy("log_stream", "log_time").agg(F.min("vehicles").alias("least"), F.max("vehicles").alias("most"))
    stamp = F.regexp_extract("file_name", STAMP_IN_NAME_REGEX, 1)
    return (saved.join(uploads, ["log_stream", "file_name"], "left").join(counts, ["log_stream", "log_time"], "left")
            .select("log_stream", "log_time", "file_name", stamp_time(F.when(stamp != "", stamp)).alias("snapshot_time"),
                    "uploaded_path", F.when(F.col("least") == F.col("most"), F.col("least")).alias("vehicles")))


def stream_feeds(log: DataFrame) -> DataFrame:
    """Which depot feed each host uploads to: ``log_stream, feed`` (from upload lines)."""
    up = _extract(UPLOADED_REGEX)
    return (log.where(F.col("log_group") == POLLER_GROUP)
            .select("log_stream", folder_name(up).alias("feed"))
            .where(F.col("feed").isNotNull()).distinct())


def fetched_vs_landed(log: DataFrame, heartbeat: DataFrame) -> DataFrame:
    """Reconcile each logged poll's fetched count with the reports in the snapshot file
    it uploaded; also list landed snapshots no poll line accounts for.

    ``heartbeat`` is :func:`fleetbeat.operators.landing.feed_heartbeat` of the landing
    folder. ``status``: ``match``, ``count_mismatch``, ``not_uploaded`` (the poll was
    fetched and saved but no upload line follows), ``not_landed`` (uploaded, but the
    file is missing), ``ambiguous`` (the log doesn't tell which count is the poll's) or
    ``not_logged`` (a landed file with no poll line).
    Columns: ``log_stream, feed, file_name, snapshot_time, path, log_time, fetched,
    landed_reports, complete, status`` (``path`` is NULL for a poll that never uploaded).
    """
    polls = poll_records(log)
    feeds = stream_feeds(log)
    polls = polls.join(feeds, "log_stream", "left")
    files = heartbeat.select(
        F.col("path").alias("landed_path"), F.col("feed").alias("landed_feed"),
        F.col("snapshot_time").alias("landed_time"), "reports", "complete",
        F.concat(F.lit("/"), F.col("feed"), F.lit("/"),
                 F.regexp_extract("path", r"([^/]+)$", 1)).alias("suffix_key"))
    # An upload line names the full path; a poll without one is matched on feed/file.
    polls = polls.withColumn("suffix_key", F.concat(F.lit("/"), F.col("feed"), F.lit("/"), F.col("file_name")))
    joined = polls.join(files, "suffix_key", "full_outer")
    status = (F.when(F.col("log_stream").isNull(), F.lit("not_logged"))
              .when(F.col("uploaded_path").isNull(), F.lit("not_uploaded"))
              .when(F.col("landed_path").isNull(), F.lit("not_landed"))
              .when(F.col("vehicles").isNull(), F.lit("ambiguous"))
              .when(F.col("vehicles") == F.col("reports"), F.lit("match"))
              .otherwise(F.lit("count_mismatch")))
    return joined.select(
        "log_stream",
        F.coalesce("feed", "landed_feed").alias("feed"),
        F.coalesce("file_name", F.regexp_extract("landed_path", r"([^/]+)$", 1)).alias("file_name"),
        F.coalesce("snapshot_time", "landed_time").alias("snapshot_time"),
        F.coalesce("landed_path", "uploaded_path").alias("path"),
        "log_time",
        F.col("vehicles").alias("fetched"),
        F.col("reports").alias("landed_reports"),
        "complete",
        status.alias("status"))


def launcher_picks(log: DataFrame, snaps: DataFrame) -> DataFrame:
    """For every job submission (``Latest GTFS file: <file>``), whether it picked the newest
    snapshot that had landed.

    A line is shipped up to 15 seconds after the pick, so the newest snapshot is looked up
    at both ends of that time. ``verdict``: ``newest`` (the picked file is the newest at both
    ends), ``behind`` (it is older than the newest even at the earlier end) or
    ``undecidable`` (a poll landed in between, or the host's feed is unknown).
    Columns: ``log_stream, log_time, feed, picked_file, picked_time, newest_before,
    newest_time, verdict, behind_seconds`` (how far the pick is behind ``newest_before``).

    The lookups are running maxima over one timeline per feed: landings carry their poll
    time, picks look up the greatest one so far.
    """
    lines = (log.where(F.col("log_group") == LAUNCHER_GROUP)
             .select("log_stream", "log_time", _extract(PICKED_REGEX).alias("picked_file"))
             .where(F.col("picked_file").isNotNull()))
    picks = without_repeats(lines, ["log_stream", "picked_file"]).join(stream_feeds(log), "log_stream", "left")
    ends = picks.select("*", F.explode(F.array(F.lit(0), F.lit(SHIPPING_SECONDS))).alias("earlier"))
    events = ends.withColumn("at", F.unix_micros("log_time") - F.col("earlier") * 1_000_000).withColumn(
        "landed", F.lit(None).cast("timestamp"))
    landings = snaps.select("feed", F.unix_micros("modification_time").alias("at"), F.col("snapshot_time").alias("landed"))
    looked = max_before(events.unionByName(landings, allowMissingColumns=True), ["feed"], "at", "landed", "newest",
                        inclusive=True, counts=F.col("landed").isNotNull())
    at = lambda seconds: F.max(F.when(F.col("earlier") == seconds, F.col("newest")))
    both = (looked.where("earlier is not null").groupBy("log_stream", "log_time", "feed", "picked_file")
            .agg(at(SHIPPING_SECONDS).alias("newest_before"), at(0).alias("newest_time")))
    stamp = F.regexp_extract("picked_file", STAMP_IN_NAME_REGEX, 1)
    picked, before, after = stamp_time(F.when(stamp != "", stamp)), F.col("newest_before"), F.col("newest_time")
    verdict = (F.when(picked < before, "behind").when((picked == before) & (picked == after), "newest")
               .otherwise("undecidable"))
    return both.select("log_stream", "log_time", "feed", "picked_file", picked.alias("picked_time"), "newest_before",
                       "newest_time", verdict.alias("verdict"),
                       F.when(picked.isNotNull() & before.isNotNull(),
                              F.greatest(F.unix_seconds(before) - F.unix_seconds(picked), F.lit(0)))
                       .alias("behind_seconds"))
