"""The report archive cleaned for analyses: one spelling per id, one row per fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.plans.movement import known_speed, on_earth, polled_reports
from fleetbeat.session import scratch_path

IDS = ("trip_id", "route_id", "vehicle_id")
TEXTS = ("trip_start_time", "trip_start_date", "license_plate")


def standard_values(flat: DataFrame) -> DataFrame:
    """``flat`` with ids in upper case, texts without surrounding spaces and NULL if nothing
    is left, and NULL for unusable positions (both coordinates), speeds and bearings.
    Values that went through once come out unchanged."""
    text = {c: F.trim(c) for c in TEXTS} | {c: F.upper(F.trim(c)) for c in IDS}
    bearing = F.col("bearing").between(0, 360)
    return flat.withColumns({c: F.nullif(v, F.lit("")) for c, v in text.items()} | {
        "latitude": F.when(on_earth(), F.col("latitude")), "longitude": F.when(on_earth(), F.col("longitude")),
        "speed": F.when(known_speed(), F.col("speed")), "bearing": F.when(bearing, F.col("bearing"))})


def merge_repeats(polled: DataFrame) -> DataFrame:
    """One row per feed and distinct report, with the first poll that showed it
    (``first_seen``) and how often it came (``copies``).

    Reports are dealt out first: most differ, so merging before the shuffle would only fill memory."""
    return (polled.repartition("feed", *IDS, "event_time").groupBy("feed", *schemas.FLAT_COLUMNS, "event_time")
            .agg(F.min("poll_time").alias("first_seen"), F.count(F.lit(1)).alias("copies")))


def standardise_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the standardised archive to ``out_root`` (default: a new folder under the
    checkpoint root) and returns it as read back."""
    root = out_root or scratch_path(spark, "standard-reports")
    merge_repeats(standard_values(polled_reports(spark, data_dir))).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)
