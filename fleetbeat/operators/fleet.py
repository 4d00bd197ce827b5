"""Fleet KPIs: located buses, report ages, stopped/stale shares, congestion, network speed.

Every KPI function takes an optional ``group`` (e.g. ``["feed"]`` or ``["source_file"]``)
so the same code yields the network row, a row per depot feed or a row per snapshot.

Counting rules (kept on purpose): numerators count located rows, denominators count
distinct non-NULL vehicle ids, so a NULL-id row can push a share above 100%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.functions.labels import passenger_risk
from fleetbeat.functions.numbers import nan_to_null, percentage, rint_tenth
from fleetbeat.functions.times import seconds_since_update
from fleetbeat.params import DEFAULT, Thresholds

LOCATED_COLUMNS = ["route_id", "trip_id", "vehicle_id", "latitude", "longitude", "speed", "last_update"]


def located_vehicles(latest: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Newest rows that carry both coordinates (0 and out-of-range values count).

    An older report with coordinates is never used instead: a vehicle whose newest
    report has no position leaves every vehicle KPI.
    """
    return (latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(*group, *LOCATED_COLUMNS))


def with_age(df: DataFrame, as_of, time_col: str = "last_update",
             name: str = "seconds_since_update") -> DataFrame:
    """Adds the report age in fractional seconds at ``as_of`` (datetime, epoch seconds or
    a timestamp Column such as each snapshot's own poll time)."""
    return df.withColumn(name, seconds_since_update(time_col, as_of))


def report_ages(latest: DataFrame, as_of) -> DataFrame:
    """``vehicle_id, last_update, seconds_since_update`` for every newest row."""
    return with_age(latest, as_of).select("vehicle_id", "last_update", "seconds_since_update")


def _is_stopped() -> Column:
    return F.col("speed") == 0


def _is_stale(stale_after: float) -> Column:
    return F.col("seconds_since_update") > stale_after


def fleet_size(located: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``total_buses``: distinct non-NULL vehicle ids among located rows."""
    return located.groupBy(*group).agg(F.count_distinct("vehicle_id").alias("total_buses"))


def stopped_share(located: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``total_buses, stopped, pct_stopped``; speed exactly 0 is stopped."""
    agg = located.groupBy(*group).agg(
        F.count_distinct("vehicle_id").alias("total_buses"),
        F.count_if(_is_stopped()).alias("stopped"))
    return agg.withColumn("pct_stopped", percentage("stopped", "total_buses"))


def stale_share(located_aged: DataFrame, stale_after: float = DEFAULT.stale_after,
                group: Sequence[str] = ()) -> DataFrame:
    """``total_buses, stale, pct_stale``; an age equal to the threshold, or NULL, is not stale."""
    agg = located_aged.groupBy(*group).agg(
        F.count_distinct("vehicle_id").alias("total_buses"),
        F.count_if(_is_stale(stale_after)).alias("stale"))
    return agg.withColumn("pct_stale", percentage("stale", "total_buses"))


def route_congestion(routes: DataFrame, congested_below: float = DEFAULT.congested_below,
                     group: Sequence[str] = ()) -> DataFrame:
    """``congested_routes`` (route rows, the NULL route included, with average speed
    strictly below the threshold; NULL and NaN never) and ``total_routes`` (distinct
    non-NULL route ids)."""
    return routes.groupBy(*group).agg(
        F.count_if(F.col("avg_speed") < congested_below).alias("congested_routes"),
        F.count_distinct("route_id").alias("total_routes"))


def network_speed(routes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``avg_network_speed``: unweighted mean of route averages (NULL and NaN skipped),
    one decimal with the scaled value rounded half to even; NULL when there is none."""
    return routes.groupBy(*group).agg(
        rint_tenth(F.avg(nan_to_null("avg_speed"))).alias("avg_network_speed"))


def network_status(located_aged: DataFrame, routes: DataFrame, thresholds: Thresholds = DEFAULT,
                   group: Sequence[str] = ()) -> DataFrame:
    """The KPI bar: one row (per ``group``) of
    ``total_buses, pct_stopped, pct_stale, congested_routes, total_routes,
    avg_network_speed, passenger_risk``.

    The vehicle and route aggregates are computed separately, stacked with
    ``unionByName`` and collapsed with one more aggregate, so no join is needed.
    """
    vehicles = located_aged.groupBy(*group).agg(
        F.count_distinct("vehicle_id").alias("total_buses"),
        F.count_if(_is_stopped()).alias("stopped"),
        F.count_if(_is_stale(thresholds.stale_after)).alias("stale"))
    route_side = routes.groupBy(*group).agg(
        F.count_if(F.col("avg_speed") < thresholds.congested_below).alias("congested_routes"),
        F.count_distinct("route_id").alias("total_routes"),
        rint_tenth(F.avg(nan_to_null("avg_speed"))).alias("avg_network_speed"))
    stacked = vehicles.unionByName(route_side, allowMissingColumns=True)
    row = stacked.groupBy(*group).agg(
        F.coalesce(F.max("total_buses"), F.lit(0)).alias("total_buses"),
        F.coalesce(F.max("stopped"), F.lit(0)).alias("stopped"),
        F.coalesce(F.max("stale"), F.lit(0)).alias("stale"),
        F.coalesce(F.max("congested_routes"), F.lit(0)).alias("congested_routes"),
        F.coalesce(F.max("total_routes"), F.lit(0)).alias("total_routes"),
        F.max("avg_network_speed").alias("avg_network_speed"))
    row = (row.withColumn("pct_stopped", percentage("stopped", "total_buses"))
              .withColumn("pct_stale", percentage("stale", "total_buses")))
    row = row.withColumn("passenger_risk", passenger_risk("pct_stopped", "pct_stale", thresholds))
    return row.select(*group, *schemas.NETWORK_STATUS_COLUMNS)


def status_summary(status: DataFrame) -> DataFrame:
    """The KPI bar's text from a :func:`network_status` row: ``routes_congested`` as
    ``congested/total``, the two percent labels, and the passenger sentence."""
    return status.select(
        F.concat_ws("/", F.col("congested_routes").cast("string"),
                    F.col("total_routes").cast("string")).alias("routes_congested"),
        F.format_string("%.1f%%", "pct_stopped").alias("stopped_label"),
        F.format_string("%.1f%%", "pct_stale").alias("stale_label"),
        F.format_string(
            "%.1f%% of buses are currently stopped; %.1f%% of buses have not updated recently; "
            "%d routes show congestion",
            "pct_stopped", "pct_stale", "congested_routes").alias("passenger_text"),
    )
