"""When each vehicle was really sending.

A vehicle sends as long as its fixes are fresh: silent and frozen transponders leave gaps.
The stream stores every fix once (:func:`fix_table`), whatever the number of reports and
files that repeat it, and the stretches without a long gap follow from the stored fixes. So a
late file can extend a session or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.operators import landing
from fleetbeat.streaming.merged import MergedTable

# The longest age at which the dashboard can still call a vehicle live.
SILENT_AFTER_SECONDS = 180

FIXES = "feed string, vehicle_id string, event_time timestamp, reports bigint, trips array<string>"


def merge_fixes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", "vehicle_id", "event_time").agg(
        F.sum("reports").alias("reports"), F.array_distinct(F.flatten(F.collect_list("trips"))).alias("trips"))


def sent_fixes(files: DataFrame) -> DataFrame:
    """The fixes in landed files (:data:`FIXES`). Reports without a vehicle id or a fix time do
    not count, nor do fixes later than the poll that fetched them."""
    rows = landing.report_rows(landing.with_reports(landing.snapshots(files)))
    sent = rows.where(F.col("vehicle_id").isNotNull() & (F.col("event_time") <= F.col("snapshot_time")))
    return (sent.groupBy("feed", "vehicle_id", "event_time")
            .agg(F.count(F.lit(1)).alias("reports"), F.collect_set("trip_id").alias("trips")))


def fix_table(root: str) -> MergedTable:
    return MergedTable(root, "event_time", merge_fixes)


def sessions(fixes: DataFrame, silent_after: int = SILENT_AFTER_SECONDS) -> DataFrame:
    """``feed, vehicle_id, session_start, session_end, fixes, reports, trips`` for each stretch
    of fixes at most ``silent_after`` seconds apart."""
    # Fix times are whole seconds, and a gap as long as the window's would already part them.
    stretch = F.session_window("event_time", f"{silent_after * 1000 + 500} milliseconds")
    return fixes.groupBy("feed", "vehicle_id", stretch).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("fixes"),
        F.sum("reports").alias("reports"),
        F.size(F.array_distinct(F.flatten(F.collect_list("trips")))).cast("bigint").alias("trips")).drop("session_window")
