"""Reports that lost their vehicle id, given back to the vehicle they came from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbeat.plans.health import JUMP_ABOVE_KMH
from fleetbeat.plans.movement import nearby, on_earth, polled_reports
from fleetbeat.session import checkpoint_root, scratch_path

LOOK_BACK_SECONDS = 60
# Reports of a feed are searched together for this long.
BLOCK_SECONDS = 600
# To measure how well ids are found again, one known id in this many is hidden.
HIDE_ONE_IN = 20

log = logging.getLogger(__name__)


def missing_vehicles(polled: DataFrame, files: DataFrame, look_back: int = LOOK_BACK_SECONDS) -> DataFrame:
    """Vehicles that are in no report of a file but had a position shortly before it.

    ``files`` has ``source_file, feed, t`` (epoch seconds of the poll). Output: ``source_file,
    vehicle_id, seen_t, lat, lon, last_trip``, as the newest earlier file of the feed shows it.

    Reports are dealt out once, by feed and :data:`BLOCK_SECONDS` of polls, so whole files stay
    together. In each block, a vehicle's list of sightings is held against the files polled then,
    and only files without it are looked at further.
    """
    # NULL trips sort last.
    at = F.when(on_earth(), F.struct("latitude", "longitude", F.col("trip_id").isNull().alias("no_trip"), "trip_id"))
    width = max(BLOCK_SECONDS, look_back)
    block = lambda t: F.floor(t / width)
    seen_t = F.unix_seconds("poll_time")
    # The last sightings of a block also count for files early in the next one.
    seen = (polled.where("vehicle_id is not null and poll_time is not null")
            .select("feed", "vehicle_id", F.struct(seen_t.alias("t"), "source_file", at.alias("at")).alias("sighting"),
                    F.explode(F.array_distinct(F.array(block(seen_t), block(seen_t + look_back)))).alias("block"))
            .repartition("feed", "block").groupBy("feed", "block", "vehicle_id").agg(F.collect_list("sighting").alias("seen")))
    polls = files.groupBy("feed", block(F.col("t")).alias("block")).agg(F.collect_list(F.struct("t", "source_file")).alias("polls"))
    without = F.array_except("polls", F.transform("seen", lambda s: F.struct(s.t.alias("t"), s.source_file.alias("source_file"))))
    earlier = F.filter("seen", lambda s: s.at.isNotNull() & (s.t < F.col("file.t")) & (s.t >= F.col("file.t") - look_back))
    newest = F.array_min(F.transform(earlier, lambda s: F.struct((-s.t).alias("age"), s.at.alias("at"))))
    return (seen.join(polls, ["feed", "block"]).select("vehicle_id", "seen", F.explode(without).alias("file"))
            .select("file.source_file", "vehicle_id", newest.alias("newest")).where("newest is not null")
            .select("source_file", "vehicle_id", (-F.col("newest.age")).alias("seen_t"), F.col("newest.at.latitude").alias("lat"),
                    F.col("newest.at.longitude").alias("lon"), F.col("newest.at.trip_id").alias("last_trip")))


def matched_reports(polled: DataFrame, look_back: int = LOOK_BACK_SECONDS, above_kmh: float = JUMP_ABOVE_KMH) -> DataFrame:
    """Reports without a vehicle id and the vehicle that each came from: ``source_file, latitude,
    longitude, trip_id, vehicle_id, distance_m, same_trip`` (NULL if either trip is unknown).

    A report and a vehicle missing from its file belong together if each is the other's nearest
    and the vehicle need not have driven faster than ``above_kmh``. Only those within reach of each
    other at that speed are compared: if the nearest is further away, there is no match anyway.
    """
    checkpoint_root(polled.sparkSession)
    lost = (polled.where(F.col("vehicle_id").isNull() & F.col("poll_time").isNotNull() & on_earth())
            .select("source_file", "feed", F.unix_seconds("poll_time").alias("t"), "latitude", "longitude", "trip_id")
            .distinct().checkpoint())
    missing = missing_vehicles(polled, lost.select("source_file", "feed", "t").distinct(), look_back)
    pairs = nearby(lost.drop("feed"), missing, ["source_file"], above_kmh / 3.6 * look_back + 1)
    # Equal distances can differ in their last digits.
    near = F.round("metres", 6)
    of_report = Window.partitionBy("source_file", "latitude", "longitude", "trip_id").orderBy(near, "vehicle_id")
    of_vehicle = Window.partitionBy("source_file", "vehicle_id").orderBy(near, "latitude", "longitude", F.asc_nulls_last("trip_id"))
    return (pairs.withColumn("choice", F.row_number().over(of_report)).withColumn("chosen", F.row_number().over(of_vehicle))
            .where((F.col("choice") == 1) & (F.col("chosen") == 1)
                   & (F.col("metres") * 3.6 <= above_kmh * (F.col("t") - F.col("seen_t"))))
            .select("source_file", "latitude", "longitude", "trip_id", "vehicle_id", F.col("metres").alias("distance_m"),
                    (F.col("trip_id") == F.col("last_trip")).alias("same_trip")))


def recovery_rate(polled: DataFrame, one_in: int = HIDE_ONE_IN) -> DataFrame:
    """How well lost ids are found again, measured by hiding one known id in ``one_in``: ``hidden``
    (vehicles of a file whose id was hidden), ``found`` (matched to any vehicle), ``right``."""
    hide = F.pmod(F.xxhash64("source_file", "vehicle_id"), F.lit(one_in)) == 0
    marked = polled.withColumn("hidden_id", F.when(hide, F.col("vehicle_id")))
    found = matched_reports(marked.withColumn("vehicle_id", F.when(F.col("hidden_id").isNull(), F.col("vehicle_id"))))
    place = ["source_file", "latitude", "longitude"]
    hidden = (marked.where(F.col("hidden_id").isNotNull() & F.col("poll_time").isNotNull() & on_earth())
              .select(*place, F.col("trip_id").alias("hidden_trip"), "hidden_id").distinct())
    same = [F.col(f"h.{c}") == F.col(f"f.{c}") for c in place] + [F.col("hidden_trip").eqNullSafe(F.col("trip_id"))]
    each = (hidden.alias("h").join(found.alias("f"), same, "left").groupBy("h.source_file", "hidden_id")
            .agg((F.count("vehicle_id") > 0).alias("found"), F.bool_or(F.col("vehicle_id") == F.col("hidden_id")).alias("right")))
    return each.agg(F.count(F.lit(1)).alias("hidden"), F.count_if("found").alias("found"), F.count_if("right").alias("right"))


def recovered_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicles of all reports in the archive that lost their id.

    How well known ids are found again is measured on the same reports, logged, and kept
    (``rate``) in a new folder under the checkpoint root, beside the positions that both need.
    """
    folder = scratch_path(spark, "lost-ids")
    (polled_reports(spark, data_dir).select("source_file", "feed", "poll_time", "vehicle_id", "latitude", "longitude", "trip_id")
     .write.parquet(f"{folder}/positions"))
    polled = spark.read.parquet(f"{folder}/positions")
    recovery_rate(polled).write.parquet(f"{folder}/rate")
    log.info("hidden vehicle ids: %s", spark.read.parquet(f"{folder}/rate").first())
    return matched_reports(polled)
