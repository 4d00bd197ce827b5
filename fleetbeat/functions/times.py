"""Time expressions: epoch text to timestamps, report ages, snapshot stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbeat.params import epoch_seconds

# Largest epoch second that is still a valid timestamp (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799


def epoch_seconds_value(text: Column | str) -> Column:
    """The trimmed text as a whole number of epoch seconds, or NULL.

    Only plain digit strings in 0..253402300799 are accepted: signs, fractions,
    exponents, empty or non-numeric text give NULL and never raise.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    n = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    return F.when(n.between(F.lit(0), F.lit(MAX_EPOCH_SECONDS)), n)


def event_time(text: Column | str) -> Column:
    """Epoch-seconds text to a timestamp; NULL for anything not a valid epoch.

    Works on the number directly, so the session time zone never matters.
    """
    return F.timestamp_seconds(epoch_seconds_value(text))


def as_of_literal(as_of) -> Column:
    """A timestamp literal for a clock value given as a datetime or epoch seconds."""
    micros = int(round(epoch_seconds(as_of) * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (negative if reversed)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def seconds_since_update(ts: Column | str, as_of) -> Column:
    """Age of a report at ``as_of`` in fractional seconds; negative for a future report.

    ``as_of`` may be a datetime, epoch seconds or a timestamp Column.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    clock = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    return seconds_between(clock, ts)


def snapshot_stamp(ts: Column | str) -> Column:
    """Timestamp to the UTC file-name stamp ``YYYYMMDDTHHMMSSZ``.

    Built from epoch seconds, so neither the session time zone nor its clock changes matter.
    """
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    clock = [F.lpad(F.pmod(F.floor(seconds / unit), F.lit(size)).cast("string"), 2, "0")
             for unit, size in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(F.replace(day, F.lit("-"), F.lit("")), F.lit("T"), *clock, F.lit("Z"))


def stamp_time(stamp: Column | str) -> Column:
    """The inverse of :func:`snapshot_stamp`: NULL for a malformed or impossible stamp.
    The trailing ``Z`` is parsed as the UTC offset, so the session time zone never matters."""
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmssX"))


def coerce_utc(df, name: str) -> Column:
    """Column ``name`` of ``df`` as a timestamp read in UTC, whatever it arrives as: a
    timestamp stays as it is, a wall-clock (NTZ) value is taken as UTC, and text (the
    CSV copy writes ``2024-01-01T00:00:00.000Z``) is parsed, offset-less text as UTC.
    Text that does not parse becomes NULL."""
    dtype = df.schema[name].dataType
    v = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return v
    if isinstance(dtype, T.TimestampNTZType):
        return F.concat(v.cast("string"), F.lit("Z")).cast("timestamp")
    text = F.trim(v.cast("string"))
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.coalesce(
        F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]XXX")),
    )
