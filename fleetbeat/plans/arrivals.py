"""When a bus will be one kilometre further on, learned from earlier reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.operators.poller_log import utc_hour
from fleetbeat.params import epoch_seconds, utc
from fleetbeat.plans.health import haversine_m
from fleetbeat.plans.movement import EARTH_RADIUS_M, on_earth, polled_reports
from fleetbeat.session import scratch_path

LEAVES_AFTER_M = 1000.0
ASK_EVERY_SECONDS = 300
MAX_AGE_SECONDS = 60
# While learning, buses that take longer than this are taken to be out of service.
LEARN_WITHIN_SECONDS = 3600
SUMMARY_SIZE = 800
# Used where nothing was learned: one kilometre at 15 km/h.
DEFAULT_SECONDS = 240.0

log = logging.getLogger(__name__)


def vehicle_fixes(polled: DataFrame) -> DataFrame:
    """One position for each vehicle and poll: ``vehicle_id, t`` (epoch seconds), ``latitude,
    longitude, route_id``. Reports without a vehicle, a route, a position or a poll time are left out."""
    at = F.min(F.struct("latitude", "longitude", "route_id")).alias("at")
    return (polled.where(on_earth()).dropna(subset=["vehicle_id", "route_id", "poll_time"])
            .groupBy("vehicle_id", F.unix_seconds("poll_time").alias("t")).agg(at).select("vehicle_id", "t", "at.*"))


def journeys(fixes: DataFrame, first: dt.datetime, last: dt.datetime, within_seconds: int | None = None) -> DataFrame:
    """What a passenger who asks every five minutes from ``first`` to ``last`` would see:
    ``vehicle_id, asked_at, route_id, start_time, travel_seconds``.

    A journey starts at the vehicle's newest fix, if that is at most a minute old, and ends at
    its first fix at least a kilometre away. Vehicles that never get there are left out, and so
    are those that take more than ``within_seconds``. With that limit, each start only meets the
    fixes of its own stretch of time, so the work per fix stays the same however long the archive.
    """
    asked = F.ceil(F.col("t") / ASK_EVERY_SECONDS) * ASK_EVERY_SECONDS
    starts = (fixes.withColumn("asked", asked)
              .where((F.col("asked") - F.col("t") <= MAX_AGE_SECONDS) & F.col("asked").between(epoch_seconds(first), epoch_seconds(last)))
              .groupBy("vehicle_id", "asked").agg(F.max(F.struct("t", "latitude", "longitude", "route_id")).alias("start")))
    later = fixes.where(F.col("t") > epoch_seconds(first) - MAX_AGE_SECONDS).select("vehicle_id", "t", "latitude", "longitude")
    keys, ahead = ["vehicle_id"], F.col("t") > F.col("start.t")
    if within_seconds:
        block = lambda t: F.floor(F.col(t) / within_seconds)
        starts = starts.withColumn("block", F.explode(F.array(block("start.t"), block("start.t") + 1)))
        later = later.withColumn("block", block("t"))
        keys, ahead = [*keys, "block"], ahead & (F.col("t") - F.col("start.t") <= within_seconds)
    metres = haversine_m(F.col("start.latitude"), F.col("start.longitude"), F.col("latitude"), F.col("longitude"), EARTH_RADIUS_M)
    return (starts.join(later, keys).where(ahead & (metres >= LEAVES_AFTER_M))
            .groupBy("vehicle_id", "asked", "start").agg(F.min("t").alias("arrived"))
            .select("vehicle_id", F.timestamp_seconds("asked").alias("asked_at"), "start.route_id",
                    F.timestamp_seconds("start.t").alias("start_time"), (F.col("arrived") - F.col("start.t")).alias("travel_seconds")))


def travel_summaries(done: DataFrame) -> DataFrame:
    """``route_id, hour, journeys, summary`` of travel times, small enough to keep for ever.
    Those of several hours or runs can be merged."""
    return done.groupBy("route_id", utc_hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("journeys"), F.kll_sketch_agg_bigint("travel_seconds", F.lit(SUMMARY_SIZE)).alias("summary"))


def with_estimates(asked: DataFrame, summaries: DataFrame) -> DataFrame:
    """Adds ``estimated_seconds``: the median travel time of the route in the stored summaries,
    that of all routes where the route is new, or :data:`DEFAULT_SECONDS` if there are none."""
    median = F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("summary"), F.lit(0.5)).cast("double")
    known = summaries.where("journeys > 0")
    overall = known.groupBy(F.lit(1)).agg(median.alias("seconds")).first()
    routes = known.groupBy("route_id").agg(median.alias("_median"))
    fallback = F.lit(overall.seconds if overall else DEFAULT_SECONDS)
    return asked.join(routes, "route_id", "left").select(*asked.columns, F.coalesce("_median", fallback).alias("estimated_seconds"))


def estimate_error(estimates: DataFrame) -> DataFrame:
    """How good the estimates were: ``estimates, mean_error`` and ``median_guess_error``, what the
    mean error would be if every estimate were the median of the true times (seconds)."""
    miss = lambda guess: F.avg(F.abs(F.col("travel_seconds") - guess))
    middle = estimates.agg(F.percentile("travel_seconds", F.lit(0.5)).alias("median")).first().median
    return estimates.agg(F.count(F.lit(1)).alias("estimates"), miss(F.col("estimated_seconds")).alias("mean_error"),
                         miss(F.lit(middle).cast("double")).alias("median_guess_error"))


def arrival_estimates(spark: SparkSession, data_dir: str, first: dt.datetime = utc(2025, 6, 2, 14),
                      last: dt.datetime = utc(2025, 6, 2, 14, 55)) -> DataFrame:
    """Estimates for every five minutes from ``first`` to ``last``, learned from the reports before
    ``first``, beside the true travel times.

    A new folder under the checkpoint root keeps the learned summaries (``learned``), the
    estimates and their error (``error``), which is logged too.
    """
    folder = scratch_path(spark, "arrivals")
    vehicle_fixes(polled_reports(spark, data_dir)).write.parquet(f"{folder}/fixes")
    fixes = spark.read.parquet(f"{folder}/fixes")
    before = fixes.where(F.col("t") < epoch_seconds(first))
    travel_summaries(journeys(before, utc(1970, 1, 1), first, LEARN_WITHIN_SECONDS)).write.parquet(f"{folder}/learned")
    with_estimates(journeys(fixes, first, last), spark.read.parquet(f"{folder}/learned")).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")
    estimate_error(estimates).write.parquet(f"{folder}/error")
    log.info("arrival estimates: %s", spark.read.parquet(f"{folder}/error").first())
    return estimates.select("vehicle_id", "asked_at", "route_id", "start_time", "travel_seconds", "estimated_seconds")
