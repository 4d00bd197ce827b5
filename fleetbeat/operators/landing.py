"""Operators over the landing folder: one row per landed file.

Input is a "landed files" DataFrame with ``path, modification_time, length, content``
(the shape of a ``binaryFile`` scan, content as text). A snapshot is a file named
``.../<feed>/vehicle_positions_<YYYYMMDDTHHMMSSZ>.json`` with a real date and time; its
reports are the objects of the content when the content is one complete JSON array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.json import is_complete_array, snapshot_reports
from fleetbeat.functions.paths import folder_name, snapshot_feed, snapshot_time
from fleetbeat.functions.times import event_time, snapshot_stamp
from fleetbeat.operators.flatten import flat_columns
from fleetbeat.operators.ordering import count_overtaken, max_before


class NoSnapshotError(RuntimeError):
    """Raised when a landing folder holds no snapshot file at all."""


def snapshots(files: DataFrame) -> DataFrame:
    """Snapshot files only, with ``feed`` and ``snapshot_time`` (the poll stamp).

    Unfinished uploads (``*.json.tmp``), manifests and impossible stamps are dropped.
    """
    return (files.withColumn("feed", snapshot_feed("path"))
            .withColumn("snapshot_time", snapshot_time("path"))
            .where(F.col("snapshot_time").isNotNull() & F.col("feed").isNotNull()))


def with_reports(snaps: DataFrame) -> DataFrame:
    """Adds ``complete`` (content is one complete JSON array) and ``reports``
    (``array<report>``, empty unless complete)."""
    return (snaps.withColumn("complete", is_complete_array("content"))
            .withColumn("reports", snapshot_reports("content")))


def snapshot_catalog(files: DataFrame) -> DataFrame:
    """Every landed file: feed folder, whether it is a snapshot, its poll time and the
    stamp rebuilt from that time (equal to the name's)."""
    t = snapshot_time("path")
    return files.select(
        "path",
        folder_name("path").alias("feed"),
        t.isNotNull().alias("is_snapshot"),
        t.alias("snapshot_time"),
        snapshot_stamp(t).alias("stamp"),
        "modification_time",
        "length",
    )


def feed_heartbeat(snaps: DataFrame) -> DataFrame:
    """Reports per poll: 0 for ``[]``, an empty or a cut-off file."""
    r = with_reports(snaps)
    return r.select("feed", "snapshot_time", "path", F.size("reports").cast("bigint").alias("reports"),
                    "complete")


def report_rows(snaps_with_reports: DataFrame, keep=("feed", "snapshot_time", "path")) -> DataFrame:
    """One flat row per report of every snapshot, repeats kept: ``keep``, the ten flat
    names and ``event_time``. A broken file adds no row."""
    exploded = snaps_with_reports.select(*keep, F.explode("reports").alias("r"))
    return exploded.select(*keep, *flat_columns("r."), event_time(F.col("r.timestamp")).alias("event_time"))


def latest_snapshot_by_stamp(snaps: DataFrame) -> DataFrame:
    """Each feed's snapshot with the greatest stamp, whatever its content; ties (same
    feed folder name and stamp under different parents) go to the greater path."""
    best = snaps.groupBy("feed").agg(F.max(F.struct("snapshot_time", "path")).alias("b"))
    return best.select("feed", F.col("b.path").alias("path"), F.col("b.snapshot_time").alias("snapshot_time"))


def latest_snapshot_by_mtime(snaps: DataFrame) -> DataFrame:
    """Each feed's most recently landed snapshot (greatest modification time, ties to the
    greater path). Differs from :func:`latest_snapshot_by_stamp` when a poll landed late."""
    best = snaps.groupBy("feed").agg(
        F.max(F.struct("modification_time", "path", "snapshot_time")).alias("b"))
    return best.select("feed", F.col("b.path").alias("path"), F.col("b.snapshot_time").alias("snapshot_time"),
                       F.col("b.modification_time").alias("modification_time"))


def newest_reporting_snapshots(snaps: DataFrame) -> DataFrame:
    """Each feed's newest snapshot (by stamp) that holds at least one report:
    ``feed, path, snapshot_time``. Empty and broken files never win."""
    counted = snaps.select("feed", "path", "snapshot_time",
                           F.size(snapshot_reports("content")).alias("n"))
    best = counted.where(F.col("n") > 0).groupBy("feed").agg(F.max(F.struct("snapshot_time", "path")).alias("b"))
    return best.select("feed", F.col("b.path").alias("path"), F.col("b.snapshot_time").alias("snapshot_time"))


def late_snapshots(snaps: DataFrame) -> DataFrame:
    """Snapshots that landed after a newer poll of the same feed had already landed,
    with ``newer_landed`` = how many such newer polls.

    Running maxima (see :func:`max_before`) tell which snapshots landed in order with all
    others of their feed. No late one and no poll it missed can lie on different sides of
    such a snapshot, so they part a feed's history into short stretches, and only
    snapshots out of order in one stretch are counted (see :func:`count_overtaken`).
    """
    s = snaps.select("feed", "path", "snapshot_time", "modification_time",
                     F.unix_micros("snapshot_time").alias("t"),
                     F.unix_micros("modification_time").alias("m"))
    s = max_before(s, ["feed"], "m", "t", "newest_landed", inclusive=True)
    s = max_before(s, ["feed"], -F.col("m"), -F.col("t"), "oldest_to_land", inclusive=True)
    late, early = F.col("newest_landed") > F.col("t"), -F.col("oldest_to_land") < F.col("t")
    s = max_before(s, ["feed"], "m", "m", "stretch", inclusive=True, counts=~late & ~early)
    return (count_overtaken(s.where(late | early), ["feed", "stretch"], "m", "t", "newer_landed").where("newer_landed > 0")
            .select("feed", "path", "snapshot_time", "modification_time", "newer_landed"))


def duplicate_snapshots(snaps: DataFrame) -> DataFrame:
    """Polls landed twice: snapshots of one feed with byte-identical content, in groups
    of two or more (``[]`` and empty files excluded). ``first_path`` is the copy with
    the earliest stamp; ``copies`` the group size.

    Content is compared through its SHA-256 digest and length, so only 40 bytes per
    file are shuffled, never the content itself.
    """
    c = F.col("content")
    keyed = (snaps.where(~c.isin("", "[]"))
             .select("feed", "path", "snapshot_time",
                     F.sha2(c, 256).alias("digest"), F.octet_length(c).alias("bytes")))
    groups = (keyed.groupBy("feed", "digest", "bytes")
              .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("snapshot_time", "path")).alias("first"))
              .where(F.col("copies") >= 2)
              .select("feed", "digest", "bytes", "copies", F.col("first.path").alias("first_path")))
    return keyed.join(groups, ["feed", "digest", "bytes"]).select(
        "feed", "path", "snapshot_time", "first_path", "copies")


def poll_gaps(snaps: DataFrame, above_seconds: int = 45, interval_seconds: int = 30) -> DataFrame:
    """Missed polls: consecutive distinct poll times of a feed more than ``above_seconds``
    apart. ``missed_polls = round(gap / interval) - 1`` (halves round up)."""
    times = snaps.select("feed", "snapshot_time").distinct().withColumn("t", F.unix_micros("snapshot_time"))
    prev = max_before(times, ["feed"], "t", "t", "prev_t")
    gap = (F.col("t") - F.col("prev_t")) / F.lit(1_000_000)
    out = prev.where(F.col("prev_t").isNotNull() & (gap > above_seconds)).select(
        "feed",
        F.timestamp_micros("prev_t").alias("gap_start"),
        F.col("snapshot_time").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"))
    missed = F.round(F.col("gap_seconds") / F.lit(float(interval_seconds))).cast("bigint") - 1
    return out.withColumn("missed_polls", missed)
