"""Dashboard parameters and their defaults.

Thresholds are in the feed's own units: seconds for ages and the feed's speed unit
(shown as km/h) for speeds. ``as_of`` is always passed in so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """The dashboard's slider values and fixed cut-offs."""

    congested_below: float = 15.0  # route average speed below this is congested
    stale_after: float = 60.0  # report age above this (seconds) is stale
    stopped_after: float = 90.0  # stopped and older than this is long-stopped
    fresh_below: float = 30.0  # route freshness: youngest age below this is Fresh
    medium_risk_above: float = 30.0  # stopped% + stale% above this is MEDIUM risk
    high_risk_above: float = 60.0  # ... and above this HIGH risk
    slow_below: float = 30.0  # map legend: Slow from congested_below up to this


DEFAULT = Thresholds()

# Slider ranges offered by the dashboard.
STALE_AFTER_CHOICES = list(range(30, 181, 10))
CONGESTED_BELOW_CHOICES = list(range(5, 31))

# Number of rows shown by the two top-k lists.
TOP_K = 10


def utc(year, month, day, hour=0, minute=0, second=0) -> dt.datetime:
    """A timezone-aware UTC datetime, for ``as_of`` arguments."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)


def epoch_seconds(when: dt.datetime | int | float) -> float:
    """Epoch seconds of a datetime (naive values are taken as UTC) or a number."""
    if isinstance(when, (int, float)):
        return float(when)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return when.timestamp()
