"""Path expressions for landed snapshot files.

A snapshot lands as ``.../<feed>/vehicle_positions_<YYYYMMDDTHHMMSSZ>.json``: the feed is
the folder, the poll time is the UTC stamp in the name. Unfinished uploads (``.tmp``),
manifests and other names are not snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbeat.functions.times import stamp_time


# File name of a snapshot (or, with extension pb, of a raw payload); the stamp is
# characters 19-34 of the name.
NAME_REGEX = r"^vehicle_positions_[0-9]{8}T[0-9]{6}Z\.%s\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The last path component."""
    return F.substring_index(_col(path), "/", -1)


def folder_name(path: Column | str) -> Column:
    """The name of the folder holding the file (the depot feed); NULL if none."""
    p = _col(path)
    name = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    return F.when(p.contains("/") & (name != ""), name)


def is_snapshot_name(path: Column | str, ext: str = "json") -> Column:
    """Whether the file name is ``vehicle_positions_<stamp>.<ext>``."""
    return file_name(path).rlike(NAME_REGEX % ext)


def snapshot_stamp_text(path: Column | str, ext: str = "json") -> Column:
    """The stamp text of a snapshot path, NULL when the name is not a snapshot name."""
    return F.when(is_snapshot_name(path, ext), F.substring(file_name(path), 19, 16))


def snapshot_feed(path: Column | str, ext: str = "json") -> Column:
    """The feed folder of a snapshot path, NULL when the name is not a snapshot name."""
    return F.when(is_snapshot_name(path, ext), folder_name(path))


def snapshot_time(path: Column | str, ext: str = "json") -> Column:
    """Poll time of a snapshot path; NULL for other names and impossible dates."""
    return stamp_time(snapshot_stamp_text(path, ext))
