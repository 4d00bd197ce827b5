"""How fast routes are: percentiles for any period, and when a route's traffic changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbeat.operators.poller_log import utc_hour
from fleetbeat.plans.movement import known_speed, polled_reports
from fleetbeat.session import scratch_path

# Size of a stored summary: percentiles are then off by less than half a percent of the speeds.
SUMMARY_SIZE = 800
WINDOW_SECONDS = 300
# Windows that each part of a series must have.
MIN_PART = 3


def speed_summaries(polled: DataFrame) -> DataFrame:
    """``route_id, hour, speeds, summary`` of the reports' speeds, small enough to keep for ever.
    Summaries of one route can be merged over any hours."""
    return (polled.where(known_speed() & F.col("poll_time").isNotNull()).groupBy("route_id", utc_hour("poll_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("speeds"), F.kll_sketch_agg_double("speed", F.lit(SUMMARY_SIZE)).alias("summary")))


def add_summaries(polled: DataFrame, folder: str) -> None:
    """Adds new reports to the stored summaries. Earlier ones stay as they are: an hour can have
    several, which count together."""
    speed_summaries(polled).write.mode("append").parquet(folder)


def percentiles(summaries: DataFrame, period: str) -> DataFrame:
    """``route_id, period, period_start, speeds, p10, p50, p90`` for each UTC ``hour`` or ``day``
    from the summaries alone."""
    seconds = {"hour": 3600, "day": 86_400}[period]
    start = F.timestamp_seconds(F.floor(F.unix_seconds("hour") / seconds) * seconds)
    merged = summaries.groupBy("route_id", F.lit(period).alias("period"), start.alias("period_start")).agg(
        F.sum("speeds").alias("speeds"), F.kll_merge_agg_double("summary").alias("summary"))
    return merged.select("route_id", "period", "period_start", "speeds", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).alias(f"p{p}") for p in (10, 50, 90)])


def traffic_changes(polled: DataFrame) -> DataFrame:
    """When each route's traffic changed most: ``route_id, windows, changed_at, before_kmh,
    after_kmh, clarity``.

    A route's series is its average speed in five-minute windows. It is cut in two where both
    parts are closest to their own means; ``clarity`` is the share of the series' variation that
    the cut explains. Every cut is judged by running sums, so a series is read once. Routes with
    fewer than six windows or a constant speed are left out.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("poll_time") / WINDOW_SECONDS) * WINDOW_SECONDS)
    series = (polled.where(known_speed() & F.col("poll_time").isNotNull() & F.col("route_id").isNotNull())
              .groupBy("route_id", start.alias("start")).agg(F.avg("speed").alias("kmh")))
    whole, so_far = Window.partitionBy("route_id"), Window.partitionBy("route_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # Speeds are taken from the route's mean, which keeps the sums of squares exact.
    each = (series.withColumn("windows", F.count(F.lit(1)).over(whole)).withColumn("mean", F.avg("kmh").over(whole))
            .withColumn("varies", F.max("kmh").over(whole) > F.min("kmh").over(whole)).withColumn("d", F.col("kmh") - F.col("mean"))
            .withColumn("spread", F.sum(F.col("d") * F.col("d")).over(whole)).withColumn("total", F.sum("d").over(whole))
            .withColumn("n", F.count(F.lit(1)).over(so_far)).withColumn("left", F.sum("d").over(so_far)))
    rest, right = F.col("windows") - F.col("n"), F.col("total") - F.col("left")
    explained = F.col("left") * F.col("left") / F.col("n") + right * right / rest
    cuts = (each.where(F.col("varies") & (F.col("n") >= MIN_PART) & (rest >= MIN_PART))
            .select("route_id", "windows", "start", (F.col("mean") + F.col("left") / F.col("n")).alias("before_kmh"),
                    (F.col("mean") + right / rest).alias("after_kmh"), (explained / F.col("spread")).alias("clarity")))
    # Equally good cuts differ in their last digits only: the earliest counts.
    best = F.min_by(F.struct("windows", F.col("start").alias("changed_at"), "before_kmh", "after_kmh", "clarity"),
                    F.struct(-F.round("clarity", 9), "start"))
    return cuts.groupBy("route_id").agg(best.alias("cut")).select("route_id", "cut.*")


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly and daily speed percentiles of every route, from summaries stored in a new folder."""
    folder = scratch_path(spark, "speed-summaries")
    add_summaries(polled_reports(spark, data_dir), folder)
    stored = spark.read.parquet(folder)
    return percentiles(stored, "hour").unionByName(percentiles(stored, "day"))


def route_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the traffic of every route in the report archive changed most."""
    return traffic_changes(polled_reports(spark, data_dir))
