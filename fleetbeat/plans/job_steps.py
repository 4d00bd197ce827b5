"""From poll to dashboard: what the refresh jobs of each depot's cluster published, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbeat.functions.paths import folder_name, snapshot_feed, snapshot_time
from fleetbeat.functions.times import as_of_literal, seconds_between
from fleetbeat.operators import landing
from fleetbeat.operators.ordering import max_before
from fleetbeat.operators.poller_log import LAUNCHER_GROUP
from fleetbeat.session import report_clock
from fleetbeat.sources.tables import poller_log, read_table, snapshot_files


def publishing_delays(steps: DataFrame, files: DataFrame, as_of) -> DataFrame:
    """One row per completed job: ``step_id, feed, snapshot_time, published_at``, the seconds
    spent on landing, waiting and running, the snapshot's age when it was published and when the
    next job replaced it (``as_of`` for a feed's last), and whether the dashboard went back to an
    older snapshot. ``landing_seconds`` is NULL for an input that is not among ``files``."""
    done = steps.where("state = 'COMPLETED'").select(
        "step_id", "input", snapshot_feed("input").alias("feed"), snapshot_time("input").alias("snapshot_time"),
        F.col("ended_at").alias("published_at"), seconds_between(F.col("started_at"), F.col("submitted_at")).alias("waiting_seconds"),
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("running_seconds"))
    landed = files.select(F.col("path").alias("input"), F.col("modification_time").alias("landed_at"))
    by_end = Window.partitionBy("feed").orderBy("published_at", "step_id")
    taken, replaced = F.col("snapshot_time"), F.coalesce(F.lead("published_at").over(by_end), as_of_literal(as_of))
    return done.join(landed, "input", "left").select(
        "step_id", "feed", "snapshot_time", "published_at", seconds_between(F.col("landed_at"), taken).alias("landing_seconds"),
        "waiting_seconds", "running_seconds", seconds_between(F.col("published_at"), taken).alias("published_age"),
        seconds_between(replaced, taken).alias("replaced_age"),
        F.coalesce(taken < F.lag("snapshot_time").over(by_end), F.lit(False)).alias("went_back"))


def submission_picks(steps: DataFrame, snaps: DataFrame, log: DataFrame) -> DataFrame:
    """Whether each job was given the newest snapshot that had landed: ``step_id, feed,
    submitted_at, picked, newest, behind_seconds, verdict, logged``.

    ``newest`` is the feed's newest snapshot by then (of equal stamps the smallest path; NULL if
    none had landed), looked up as a running maximum over one timeline of landings and
    submissions. ``verdict`` is ``newest``, ``behind`` or ``not landed``; ``logged`` tells whether
    the launcher's log names the job, as it does unless someone submitted it by hand.
    """
    jobs = steps.select("step_id", folder_name("input").alias("feed"), "submitted_at", F.col("input").alias("picked"),
                        F.unix_micros("submitted_at").alias("at"))
    landed = snaps.select("feed", "path", "snapshot_time", F.unix_micros("modification_time").alias("at"))
    timeline = jobs.unionByName(landed.select("feed", "at", "snapshot_time"), allowMissingColumns=True)
    looked = (max_before(timeline, ["feed"], "at", "snapshot_time", "newest_time", inclusive=True).where("step_id is not null")
              .drop("snapshot_time").alias("j"))
    same = (F.col("j.feed") == F.col("s.feed")) & (F.col("j.newest_time") == F.col("s.snapshot_time")) & (F.col("s.at") <= F.col("j.at"))
    newest = (looked.join(landed.alias("s"), same, "left").groupBy("step_id", "j.feed", "submitted_at", "picked", "newest_time", "j.at")
              .agg(F.min("s.path").alias("newest")))
    files = landed.select(F.col("path").alias("picked"), F.col("at").alias("landed_at"))
    named = (log.where(F.col("log_group") == LAUNCHER_GROUP)
             .select(F.explode(F.from_json("message", "StepIds array<string>")["StepIds"]).alias("step_id")).distinct()
             .withColumn("logged", F.lit(True)))
    behind = F.unix_seconds("newest_time") - F.unix_seconds(snapshot_time("picked"))
    verdict = (F.when(F.col("landed_at").isNull() | (F.col("landed_at") > F.col("at")), "not landed")
               .when(behind == 0, "newest").otherwise("behind"))
    return newest.join(files, "picked", "left").join(named, "step_id", "left").select(
        "step_id", "feed", "submitted_at", "picked", "newest", behind.alias("behind_seconds"), verdict.alias("verdict"),
        F.coalesce("logged", F.lit(False)).alias("logged"))


def launcher_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each job in ``<data_dir>/job_steps`` was given the newest snapshot."""
    return submission_picks(read_table(spark, data_dir, "job_steps"), landing.snapshots(snapshot_files(spark, data_dir)),
                            poller_log(spark, data_dir))


def dashboard_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the positions on the dashboard were, for every job in ``<data_dir>/job_steps``."""
    return publishing_delays(read_table(spark, data_dir, "job_steps"), snapshot_files(spark, data_dir), report_clock(spark))
