"""Reference SQL (DuckDB dialect) for the report-archive jobs in :mod:`fleetbeat.plans.reports`.

Each constant is one self-contained statement over a view named ``vehicle_reports``
and states what the job of the same name returns. The test suite runs them with
DuckDB and compares the rows with the Spark results. The clock is the default
``as_of`` of the jobs, 2025-06-02T15:00:00Z; thresholds are the dashboard defaults.
"""

AS_OF = "TIMESTAMP '2025-06-02 15:00:00'"



def flat_cte(extra: str = "", source: str = "vehicle_reports") -> str:
    """Nested reports to flat rows; event_time only for a plain epoch-second integer in range."""
    return FLAT_TEMPLATE.replace("{extra}", extra).replace("{source}", source)


FLAT_TEMPLATE = """flat AS (
  SELECT source_file, {extra}
         trip.route_id AS route_id, trip.trip_id AS trip_id,
         trip.start_time AS trip_start_time, trip.start_date AS trip_start_date,
         vehicle.id AS vehicle_id, vehicle.license_plate AS license_plate,
         position.latitude AS latitude, position.longitude AS longitude,
         position.speed AS speed, position.bearing AS bearing,
         "timestamp" AS ts_text,
         CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]+')
               AND TRY_CAST(trim("timestamp") AS HUGEINT) BETWEEN 0 AND 253402300799
              THEN make_timestamp(TRY_CAST(trim("timestamp") AS BIGINT) * 1000000) END AS event_time
  FROM {source})"""

FLAT = flat_cte()

FLAT_NAMES = ("route_id, trip_id, trip_start_time, trip_start_date, vehicle_id, license_plate, "
              "latitude, longitude, speed, bearing")

_TIE_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in FLAT_NAMES.split(",") if c.strip() != "vehicle_id")


def latest_cte(group: str = "") -> str:
    """Newest report per (group, vehicle_id): greatest event_time, NULLs last, ties by the
    flat columns ascending, NULLs last."""
    part = f"{group}, vehicle_id" if group else "vehicle_id"
    keep = f"{group}, " if group else ""
    return f"""latest AS (
  SELECT {keep}{FLAT_NAMES}, event_time AS last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}
                                 ORDER BY event_time DESC NULLS LAST, {_TIE_ORDER}) AS rn
    FROM flat) WHERE rn = 1)"""


def located_cte(group: str = "", as_of: str = AS_OF) -> str:
    keep = f"{group}, " if group else ""
    return f"""located AS (
  SELECT {keep}route_id, trip_id, vehicle_id, latitude, longitude, speed, last_update,
         (epoch_us({as_of}) - epoch_us(last_update)) / 1e6 AS seconds_since_update
  FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""


def routes_cte(group: str = "") -> str:
    keep = f"{group}, " if group else ""
    return f"""routes AS (
  SELECT {keep}route_id, count(DISTINCT vehicle_id) AS vehicle_count, count(DISTINCT trip_id) AS trip_count,
         avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed,
         max(event_time) AS last_update
  FROM flat GROUP BY {keep}route_id)"""


TRIPS = """trips AS (
  SELECT trip_id, route_id, trip_start_time AS start_time, trip_start_date AS start_date,
         count(DISTINCT vehicle_id) AS vehicle_count,
         avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed,
         count(DISTINCT event_time) AS gps_points, max(event_time) AS last_update
  FROM flat GROUP BY trip_id, route_id, trip_start_time, trip_start_date)"""


def pct(part: str, total: str) -> str:
    """part * 100 / total to the nearest 0.1 of the double, exact ties to even; 0 if no total."""
    return f"CASE WHEN {total} > 0 THEN CAST(printf('%.1f', CAST({part} AS DOUBLE) * 100 / {total}) AS DOUBLE) ELSE 0.0 END"


NETWORK_SPEED = ("round_even(avg(CASE WHEN NOT isnan(avg_speed) THEN avg_speed END) * 10, 0) / 10")

RISK = ("CASE WHEN pct_stopped + pct_stale > 60 THEN 'HIGH' "
        "WHEN pct_stopped + pct_stale > 30 THEN 'MEDIUM' ELSE 'LOW' END")


def status_sql(group: str = "", as_of: str = AS_OF, group_expr: str = "") -> str:
    """The KPI row, optionally per group; group_expr defines the group column on flat."""
    keep = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    extra = f"{group_expr} AS {group}, " if group_expr else ""
    join = f"r LEFT JOIN v USING ({group})" if group else "r, v"
    return f"""WITH {flat_cte(extra)},
{latest_cte(group)},
{located_cte(group, as_of)},
{routes_cte(group)},
v AS (SELECT {keep}count(DISTINCT vehicle_id) AS total_buses,
             count(*) FILTER (WHERE speed = 0) AS stopped,
             count(*) FILTER (WHERE seconds_since_update > 60) AS stale
      FROM located {by}),
r AS (SELECT {keep}count(*) FILTER (WHERE avg_speed < 15) AS congested_routes,
             count(DISTINCT route_id) AS total_routes, {NETWORK_SPEED} AS avg_network_speed
      FROM routes {by}),
k AS (SELECT {keep}coalesce(total_buses, 0) AS total_buses,
             {pct('coalesce(stopped, 0)', 'coalesce(total_buses, 0)')} AS pct_stopped,
             {pct('coalesce(stale, 0)', 'coalesce(total_buses, 0)')} AS pct_stale,
             congested_routes, total_routes, avg_network_speed
      FROM {join})
SELECT {keep}total_buses, pct_stopped, pct_stale, congested_routes, total_routes, avg_network_speed,
       {RISK} AS passenger_risk
FROM k"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_LOCATED = _with(FLAT, latest_cte(), located_cte())

FLATTEN_REPORTS_SQL = _with(FLAT) + f"SELECT source_file, {FLAT_NAMES}, event_time AS last_update FROM flat"

EVENT_TIMES_SQL = _with(FLAT) + "SELECT source_file, ts_text AS \"timestamp\", event_time FROM flat"

VALIDATE_REPORTS_SQL = _with(FLAT) + f"""SELECT source_file, {FLAT_NAMES}, event_time,
  list_filter([
    CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle_id' END,
    CASE WHEN trip_id IS NULL THEN 'missing_trip_id' END,
    CASE WHEN route_id IS NULL THEN 'missing_route_id' END,
    CASE WHEN ts_text IS NOT NULL AND event_time IS NULL THEN 'bad_timestamp' END,
    CASE WHEN ts_text IS NULL THEN 'missing_timestamp' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position' END,
    CASE WHEN NOT coalesce(latitude BETWEEN -90 AND 90, true)
           OR NOT coalesce(longitude BETWEEN -180 AND 180, true) THEN 'bad_coordinates' END,
    CASE WHEN speed < 0 OR isnan(speed) THEN 'bad_speed' END], lambda x: x IS NOT NULL) AS violations
FROM flat"""

QUARANTINE_SUMMARY_SQL = f"""WITH v AS ({VALIDATE_REPORTS_SQL})
SELECT source_file, count(*) FILTER (WHERE len(violations) = 0) AS valid_reports,
       count(*) FILTER (WHERE len(violations) > 0) AS quarantined_reports
FROM v GROUP BY source_file"""

VEHICLE_LATEST_SQL = _with(FLAT, latest_cte()) + "SELECT * FROM latest"

ROUTE_METRICS_SQL = _with(FLAT, routes_cte()) + "SELECT * FROM routes"

TRIP_METRICS_SQL = _with(FLAT, TRIPS) + "SELECT * FROM trips"

ROUTE_METRICS_PER_SNAPSHOT_SQL = _with(FLAT, routes_cte("source_file")) + "SELECT * FROM routes"

ROUTE_VIEW_SQL = _with(FLAT, routes_cte()) + "SELECT route_id, vehicle_count, avg_speed, last_update FROM routes"

TRIP_VIEW_SQL = _with(FLAT, TRIPS) + "SELECT trip_id, route_id, avg_speed, last_update FROM trips"

REPORT_AGES_SQL = _with(FLAT, latest_cte()) + (
    f"SELECT vehicle_id, last_update, (epoch_us({AS_OF}) - epoch_us(last_update)) / 1e6 AS seconds_since_update "
    "FROM latest")

LOCATED_VEHICLES_SQL = _LOCATED + (
    "SELECT route_id, trip_id, vehicle_id, latitude, longitude, speed, last_update FROM located")

STOPPED_VEHICLES_SQL = _LOCATED + (
    "SELECT route_id, trip_id, vehicle_id, speed, seconds_since_update FROM located WHERE speed = 0")

STALE_VEHICLES_SQL = _LOCATED + (
    "SELECT route_id, trip_id, vehicle_id, speed, seconds_since_update FROM located "
    "WHERE seconds_since_update > 60")

FLEET_SIZE_SQL = _LOCATED + "SELECT count(DISTINCT vehicle_id) AS total_buses FROM located"

STOPPED_SHARE_SQL = _LOCATED + f"""SELECT total_buses, stopped, {pct('stopped', 'total_buses')} AS pct_stopped
FROM (SELECT count(DISTINCT vehicle_id) AS total_buses, count(*) FILTER (WHERE speed = 0) AS stopped FROM located)"""

STALE_SHARE_SQL = _LOCATED + f"""SELECT total_buses, stale, {pct('stale', 'total_buses')} AS pct_stale
FROM (SELECT count(DISTINCT vehicle_id) AS total_buses,
             count(*) FILTER (WHERE seconds_since_update > 60) AS stale FROM located)"""

ROUTE_CONGESTION_SQL = _with(FLAT, routes_cte()) + (
    "SELECT count(*) FILTER (WHERE avg_speed < 15) AS congested_routes, "
    "count(DISTINCT route_id) AS total_routes FROM routes")

NETWORK_SPEED_SQL = _with(FLAT, routes_cte()) + f"SELECT {NETWORK_SPEED} AS avg_network_speed FROM routes"

NETWORK_STATUS_SQL = status_sql()

FEED_OF_SOURCE = "nullif(regexp_extract(source_file, '/([^/]+)/[^/]*$', 1), '')"

NETWORK_STATUS_BY_FEED_SQL = status_sql("feed", group_expr=FEED_OF_SOURCE)

SNAPSHOT_TIME_OF_SOURCE = ("try_strptime(regexp_extract(source_file, "
                           "'/[^/]+/vehicle_positions_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), '%Y%m%dT%H%M%SZ')")

NETWORK_STATUS_PER_SNAPSHOT_SQL = f"""WITH s AS ({status_sql('source_file', SNAPSHOT_TIME_OF_SOURCE)})
SELECT source_file, {FEED_OF_SOURCE} AS feed, {SNAPSHOT_TIME_OF_SOURCE} AS snapshot_time,
       total_buses, pct_stopped, pct_stale, congested_routes, total_routes, avg_network_speed, passenger_risk
FROM s"""

STATUS_SUMMARY_SQL = f"""WITH s AS ({NETWORK_STATUS_SQL})
SELECT congested_routes || '/' || total_routes AS routes_congested,
       printf('%.1f%%', pct_stopped) AS stopped_label, printf('%.1f%%', pct_stale) AS stale_label,
       printf('%.1f%% of buses are currently stopped; %.1f%% of buses have not updated recently; '
              || '%d routes show congestion', pct_stopped, pct_stale, congested_routes) AS passenger_text
FROM s"""

ROUTE_VEHICLE_STATES_SQL = _LOCATED + """SELECT route_id, count(*) AS buses,
  count(*) FILTER (WHERE speed = 0) AS stopped,
  count(*) FILTER (WHERE seconds_since_update > 60) AS stale,
  count(*) FILTER (WHERE speed = 0 AND seconds_since_update > 90) AS long_stopped
FROM located GROUP BY route_id"""

ROUTE_LIST_SQL = _LOCATED + """SELECT route_id, CAST(row_number() OVER (ORDER BY route_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT route_id FROM located WHERE route_id IS NOT NULL)"""

LONG_STOPPED_SQL = _LOCATED + """SELECT CAST(row_number() OVER (ORDER BY seconds_since_update DESC,
                                   vehicle_id ASC NULLS LAST) AS INTEGER) AS rank,
       route_id, trip_id, vehicle_id, seconds_since_update
FROM located WHERE speed = 0 AND seconds_since_update > 90
ORDER BY rank LIMIT 10"""

_DELAY_ORDER = ("CASE WHEN isnan(avg_speed) THEN NULL ELSE avg_speed END ASC NULLS LAST, "
                "trip_id ASC NULLS LAST, route_id ASC NULLS LAST, last_update ASC NULLS LAST")

DELAY_RISK_TRIPS_SQL = _with(FLAT, TRIPS) + f"""SELECT CAST(row_number() OVER (ORDER BY {_DELAY_ORDER}) AS INTEGER) AS rank,
       trip_id, route_id, avg_speed, last_update
FROM trips ORDER BY rank LIMIT 10"""

FILTERED_DELAY_RISK_TRIPS_SQL = _with(FLAT, TRIPS) + f"""SELECT CAST(row_number() OVER (ORDER BY {_DELAY_ORDER}) AS INTEGER) AS rank,
       trip_id, route_id, avg_speed, last_update
FROM trips WHERE route_id = 'U1' AND regexp_matches(trip_id, 'wk_0', 'i')
ORDER BY rank LIMIT 10"""

ROUTE_FRESHNESS_SQL = _LOCATED + """SELECT route_id, seconds_since_update,
  CASE WHEN seconds_since_update < 30 THEN 'Fresh' WHEN seconds_since_update < 60 THEN 'Delayed'
       ELSE 'Stale' END AS status
FROM (SELECT route_id, min(seconds_since_update) AS seconds_since_update
      FROM located WHERE route_id IS NOT NULL GROUP BY route_id)"""

MAP_POINTS_SQL = _LOCATED + "SELECT latitude AS lat, longitude AS lon FROM located"

FILTER_ROUTE_VEHICLES_SQL = _LOCATED + (
    "SELECT route_id, trip_id, vehicle_id, latitude, longitude, speed, last_update FROM located "
    "WHERE route_id = 'U1'")

FILTER_ROUTE_TRIPS_SQL = _with(FLAT, TRIPS) + (
    "SELECT trip_id, route_id, avg_speed, last_update FROM trips WHERE route_id = 'U1'")

SEARCH_TRIPS_SQL = _with(FLAT, TRIPS) + (
    "SELECT trip_id, route_id, avg_speed, last_update FROM trips "
    "WHERE regexp_matches(trip_id, '_wk_00000*1[0-4]', 'i')")


def _band(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL WHEN {x} < 15 THEN 'Congested' "
            f"WHEN {x} < 30 THEN 'Slow' ELSE 'Normal' END")


ROUTE_SPEED_BANDS_SQL = _with(FLAT, routes_cte()) + f"SELECT route_id, avg_speed, {_band('avg_speed')} AS band FROM routes"

SPEED_BAND_COUNTS_SQL = _LOCATED + f"SELECT {_band('speed')} AS band, count(*) AS buses FROM located GROUP BY 1"

STALE_THRESHOLD_SWEEP_SQL = _LOCATED + f"""SELECT CAST(t AS INTEGER) AS stale_after, stale, {pct('stale', 'total_buses')} AS pct_stale
FROM (SELECT t, (SELECT count(*) FROM located WHERE seconds_since_update > t) AS stale,
             (SELECT count(DISTINCT vehicle_id) FROM located) AS total_buses
      FROM range(30, 181, 10) r(t))"""

CONGESTION_THRESHOLD_SWEEP_SQL = _with(FLAT, routes_cte()) + """SELECT CAST(t AS INTEGER) AS congested_below,
       (SELECT count(*) FROM routes WHERE avg_speed < t) AS congested_routes,
       (SELECT count(DISTINCT route_id) FROM routes) AS total_routes
FROM range(5, 31) r(t)"""
