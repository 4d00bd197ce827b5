"""Column expressions shared by batch and streaming jobs."""

from fleetbeat.functions.json import is_complete_array, report_json, snapshot_json, snapshot_reports
from fleetbeat.functions.paths import (
    file_name,
    folder_name,
    snapshot_feed,
    snapshot_stamp_text,
    snapshot_time,
)
from fleetbeat.functions.times import (
    as_of_literal,
    coerce_utc,
    epoch_seconds_value,
    event_time,
    seconds_since_update,
    snapshot_stamp,
    stamp_time,
)

__all__ = [
    "as_of_literal", "coerce_utc", "epoch_seconds_value", "event_time", "file_name", "folder_name",
    "is_complete_array",
    "report_json", "seconds_since_update",
    "snapshot_feed", "snapshot_json", "snapshot_reports", "snapshot_stamp",
    "snapshot_stamp_text", "snapshot_time", "stamp_time",
]
