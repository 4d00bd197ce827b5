"""Threshold sweeps: a KPI for every value a dashboard slider offers.

Each sweep is one pass: a single aggregate holds one conditional count per slider
value, and ``inline`` turns that one row into a row per value. No join with a
threshold table is needed, and the work does not grow with the number of values
beyond one counter each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.functions.numbers import percentage
from fleetbeat.operators import fleet, latest, metrics
from fleetbeat.params import CONGESTED_BELOW_CHOICES, STALE_AFTER_CHOICES
from fleetbeat.plans.reports import flat_reports
from fleetbeat.session import report_clock


def stale_sweep(located_aged: DataFrame, choices: Sequence[int] = STALE_AFTER_CHOICES) -> DataFrame:
    """``stale_after, stale, pct_stale`` for every threshold in ``choices``."""
    age = F.col("seconds_since_update")
    row = located_aged.agg(
        F.count_distinct("vehicle_id").alias("total_buses"),
        *[F.count_if(age > t).alias(f"s{t}") for t in choices])
    rows = F.array(*[F.struct(F.lit(t).cast("int").alias("stale_after"), F.col(f"s{t}").alias("stale"))
                     for t in choices])
    out = row.select("total_buses", F.inline(rows))
    return out.select("stale_after", "stale", percentage("stale", "total_buses").alias("pct_stale"))


def congestion_sweep(routes: DataFrame, choices: Sequence[int] = CONGESTED_BELOW_CHOICES) -> DataFrame:
    """``congested_below, congested_routes, total_routes`` for every threshold."""
    avg = F.col("avg_speed")
    row = routes.agg(
        F.count_distinct("route_id").alias("total_routes"),
        *[F.count_if(avg < t).alias(f"c{t}") for t in choices])
    rows = F.array(*[F.struct(F.lit(t).cast("int").alias("congested_below"),
                              F.col(f"c{t}").alias("congested_routes")) for t in choices])
    return row.select("total_routes", F.inline(rows)).select("congested_below", "congested_routes", "total_routes")


def stale_threshold_sweep(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stale share of the report archive for every stale threshold of the slider."""
    located = fleet.located_vehicles(latest.vehicle_latest(flat_reports(spark, data_dir)))
    return stale_sweep(fleet.with_age(located, report_clock(spark, as_of)))


def congestion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congested route count of the report archive for every congestion threshold."""
    return congestion_sweep(metrics.route_metrics(flat_reports(spark, data_dir)))
