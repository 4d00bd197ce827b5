"""Nested position reports to flat rows, and format validation.

Every later table reads the flat form: ten renamed fields plus ``event_time``.
Values are carried unchanged (no trimming or case folding), so ids that differ only
by case or spaces stay different, exactly as the feed sent them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.functions.times import event_time

# Format rules checked by validate_reports, in the order they are reported.
VIOLATION_CODES = [
    "missing_vehicle_id",
    "missing_trip_id",
    "missing_route_id",
    "bad_timestamp",
    "missing_timestamp",
    "missing_position",
    "bad_coordinates",
    "bad_speed",
]


def flat_columns(prefix: str = "") -> list[Column]:
    """The ten flat columns selected out of a nested report (optionally under ``prefix``)."""
    return [F.col(prefix + src).alias(name) for name, src in schemas.FLAT_SOURCES.items()]


def flatten_reports(reports: DataFrame, keep: Sequence[str] = (), time_name: str = "event_time",
                    prefix: str = "") -> DataFrame:
    """Nested reports (``trip``, ``vehicle``, ``position``, ``timestamp``) to flat rows.

    Output: ``keep`` columns, the ten flat names, then ``time_name`` (the parsed fix
    time). A NULL struct gives NULL fields. One output row per input row.
    """
    return reports.select(
        *[F.col(k) for k in keep],
        *flat_columns(prefix),
        event_time(F.col(prefix + "timestamp")).alias(time_name),
    )


def violations(flat_timestamp_text: Column | str = "timestamp") -> Column:
    """``array<string>`` of the rule codes a flat row breaks, in :data:`VIOLATION_CODES` order.

    Expects the flat columns, ``event_time`` and the raw timestamp text. Empty strings
    are values, not missing.
    """
    raw = F.col(flat_timestamp_text) if isinstance(flat_timestamp_text, str) else flat_timestamp_text
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed")
    rules = [
        F.col("vehicle_id").isNull(),
        F.col("trip_id").isNull(),
        F.col("route_id").isNull(),
        raw.isNotNull() & F.col("event_time").isNull(),
        raw.isNull(),
        lat.isNull() | lon.isNull(),
        ~F.coalesce(lat.between(-90.0, 90.0), F.lit(True)) | ~F.coalesce(lon.between(-180.0, 180.0), F.lit(True)),
        (speed < 0) | F.isnan(speed),
    ]
    return F.array_compact(F.array(*[
        F.when(F.coalesce(rule, F.lit(False)), F.lit(code)) for code, rule in zip(VIOLATION_CODES, rules)
    ]))


def validate_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Annotate every report with the format rules it breaks; no row is dropped.

    Output: ``keep``, the ten flat names, ``event_time`` and ``violations``.
    """
    flat = reports.select(*[F.col(k) for k in keep], *flat_columns(),
                          event_time(F.col("timestamp")).alias("event_time"),
                          F.col("timestamp").alias("_raw_timestamp"))
    return flat.select(*[F.col(k) for k in keep], *schemas.FLAT_COLUMNS, "event_time",
                       violations("_raw_timestamp").alias("violations"))


def quarantine_counts(validated: DataFrame, key: str = "source_file") -> DataFrame:
    """Per ``key``: rows with no violation and rows with at least one."""
    bad = F.size("violations") > 0
    return validated.groupBy(key).agg(
        F.count_if(~bad).alias("valid_reports"),
        F.count_if(bad).alias("quarantined_reports"),
    )
