"""Dashboard lists: route picker, map points, filters, rankings, freshness and bands.

Top-k lists keep a limit because the limit is the feature (the dashboard shows ten
rows); Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
merge of k rows per partition, so no task sees more than its own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions.labels import freshness_status, speed_band
from fleetbeat.functions.numbers import nan_to_null
from fleetbeat.operators.ordering import ordered_row_number
from fleetbeat.params import DEFAULT, TOP_K, Thresholds


def _top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k; ranks are assigned over the
    k survivors only."""
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def route_list(located: DataFrame) -> DataFrame:
    """Distinct non-NULL routes of located buses with ``rank`` in binary text order.
    Ids compare exactly: 'U1', 'u1' and 'U1 ' are three routes."""
    routes = located.where(F.col("route_id").isNotNull()).select("route_id").distinct()
    return ordered_row_number(routes, [F.col("route_id")], "rank").select("route_id", "rank")


def map_points(located: DataFrame) -> DataFrame:
    """``lat, lon`` of every located row, duplicates kept."""
    return located.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def filter_route(df: DataFrame, route: str | None = None) -> DataFrame:
    """Rows whose ``route_id`` equals ``route`` exactly; ``None`` keeps every row."""
    if route is None:
        return df
    return df.where(F.col("route_id") == F.lit(route))


def search_trips(trips: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose ``trip_id`` contains a match of the regular expression ``pattern``,
    ignoring case with Unicode case folding. NULL ids never match; an empty or
    ``None`` pattern keeps every row."""
    if not pattern:
        return trips
    return trips.where(F.col("trip_id").rlike("(?iu)" + pattern))


def long_stopped(located_aged: DataFrame, thresholds: Thresholds = DEFAULT, k: int = TOP_K) -> DataFrame:
    """Stopped buses (speed exactly 0) whose report age is strictly above
    ``stopped_after``, oldest first, then by vehicle id (NULL last); the first ``k``.

    The age is the age of the last report, not a measured dwell time.
    """
    cand = located_aged.where((F.col("speed") == 0) & (F.col("seconds_since_update") > thresholds.stopped_after))
    order = [F.col("seconds_since_update").desc(), F.col("vehicle_id").asc_nulls_last()]
    return _top_k(cand, order, k, ["route_id", "trip_id", "vehicle_id", "seconds_since_update"])


def delay_risk_trips(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` slowest trips by average speed (NULL and NaN last), ties by trip id,
    route id and last update, NULLs last. Low speed is the risk signal; no timetable
    is read."""
    order = [nan_to_null("avg_speed").asc_nulls_last(), F.col("trip_id").asc_nulls_last(),
             F.col("route_id").asc_nulls_last(), F.col("last_update").asc_nulls_last()]
    return _top_k(trips, order, k, ["trip_id", "route_id", "avg_speed", "last_update"])


def route_freshness(located_aged: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Per non-NULL route: the youngest report age of its located buses and its label
    (Fresh, Delayed, Stale; a route with no timed report is Stale)."""
    agg = (located_aged.where(F.col("route_id").isNotNull())
           .groupBy("route_id").agg(F.min("seconds_since_update").alias("seconds_since_update")))
    return agg.withColumn("status", freshness_status("seconds_since_update", thresholds.stale_after,
                                                     thresholds.fresh_below))


def route_speed_bands(routes: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Each route row's average speed with its map-legend band."""
    return routes.select("route_id", "avg_speed", speed_band("avg_speed", thresholds).alias("band"))


def speed_band_counts(located: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Located buses per speed band, the NULL band (no or NaN speed) included."""
    return (located.select(speed_band("speed", thresholds).alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("buses")))


def route_vehicle_states(located_aged: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Per route (NULL is one group): located buses, stopped, stale and long-stopped."""
    stopped = F.col("speed") == 0
    age = F.col("seconds_since_update")
    return located_aged.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("buses"),
        F.count_if(stopped).alias("stopped"),
        F.count_if(age > thresholds.stale_after).alias("stale"),
        F.count_if(stopped & (age > thresholds.stopped_after)).alias("long_stopped"))


def route_view(routes: DataFrame) -> DataFrame:
    """The route list the dashboard reads: route, vehicle count, average speed, last update."""
    return routes.select("route_id", "vehicle_count", "avg_speed", "last_update")


def trip_view(trips: DataFrame) -> DataFrame:
    """The trip list the dashboard reads, one row per trip table row (not de-duplicated)."""
    return trips.select("trip_id", "route_id", "avg_speed", "last_update")
