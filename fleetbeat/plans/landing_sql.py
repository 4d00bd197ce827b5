"""Reference SQL (DuckDB dialect) for the landing-folder, poller-log, refresh and
dashboard jobs.

Each constant is one self-contained statement over views named ``snapshot_files`` and
``poller_log``. Some are deliberately brute force (the late-snapshot count is a
self-join over all pairs of a feed): they state the answer, the Spark jobs compute
it without pairing every file with every other.
"""

from fleetbeat.plans.reports_sql import (
    FLAT_NAMES,
    NETWORK_SPEED,
    RISK,
    _TIE_ORDER,
    pct,
)

_SNAP_RE = "'/([^/]+)/vehicle_positions_([0-9]{8}T[0-9]{6}Z)\\.json$'"

SNAPS = f"""snaps AS (
  SELECT * FROM (
    SELECT path, timezone('UTC', modification_time) AS modification_time, length, content,
           regexp_extract(path, {_SNAP_RE}, 1) AS feed,
           try_strptime(regexp_extract(path, {_SNAP_RE}, 2), '%Y%m%dT%H%M%SZ') AS snapshot_time,
           CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS complete
    FROM snapshot_files WHERE regexp_matches(path, {_SNAP_RE}))
  WHERE snapshot_time IS NOT NULL)"""

_REPORT_TYPE = ('[{"trip": {"trip_id": "VARCHAR", "route_id": "VARCHAR", "start_time": "VARCHAR", '
                '"start_date": "VARCHAR"}, "vehicle": {"id": "VARCHAR", "license_plate": "VARCHAR"}, '
                '"position": {"latitude": "DOUBLE", "longitude": "DOUBLE", "speed": "DOUBLE", '
                '"bearing": "DOUBLE"}, "timestamp": "VARCHAR"}]')

_EVENT_TIME = """CASE WHEN regexp_full_match(trim(r.timestamp), '[0-9]+')
               AND TRY_CAST(trim(r.timestamp) AS HUGEINT) BETWEEN 0 AND 253402300799
              THEN make_timestamp(TRY_CAST(trim(r.timestamp) AS BIGINT) * 1000000) END"""

REPORTS = f"""reports AS (
  SELECT feed, snapshot_time, path,
         r.trip.route_id AS route_id, r.trip.trip_id AS trip_id,
         r.trip.start_time AS trip_start_time, r.trip.start_date AS trip_start_date,
         r.vehicle.id AS vehicle_id, r.vehicle.license_plate AS license_plate,
         r.position.latitude AS latitude, r.position.longitude AS longitude,
         r.position.speed AS speed, r.position.bearing AS bearing,
         {_EVENT_TIME} AS event_time
  FROM (SELECT feed, snapshot_time, path, unnest(from_json(content, '{_REPORT_TYPE}')) AS r
        FROM snaps WHERE complete))"""

COUNTS = """counts AS (
  SELECT *, CAST(CASE WHEN complete THEN json_array_length(content) ELSE 0 END AS BIGINT) AS reports
  FROM snaps)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SNAPSHOT_CATALOG_SQL = f"""SELECT path, nullif(regexp_extract(path, '/([^/]+)/[^/]*$', 1), '') AS feed,
       t IS NOT NULL AS is_snapshot, t AS snapshot_time, strftime(t, '%Y%m%dT%H%M%SZ') AS stamp,
       timezone('UTC', modification_time) AS modification_time, length
FROM (SELECT *, try_strptime(nullif(regexp_extract(path, {_SNAP_RE}, 2), ''), '%Y%m%dT%H%M%SZ') AS t
      FROM snapshot_files)"""

FEED_HEARTBEAT_SQL = _with(SNAPS, COUNTS) + "SELECT feed, snapshot_time, path, reports, complete FROM counts"

LATEST_SNAPSHOT_BY_STAMP_SQL = _with(SNAPS) + """SELECT feed, path, snapshot_time FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY snapshot_time DESC, path DESC) AS rn FROM snaps)
WHERE rn = 1"""

LATEST_SNAPSHOT_BY_MTIME_SQL = _with(SNAPS) + """SELECT feed, path, snapshot_time, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modification_time DESC, path DESC) AS rn FROM snaps)
WHERE rn = 1"""

READ_ALL_SNAPSHOTS_SQL = _with(SNAPS, REPORTS) + f"""SELECT feed, snapshot_time, path, {FLAT_NAMES}, event_time
FROM reports"""

LATE_SNAPSHOTS_SQL = _with(SNAPS) + """SELECT s.feed, s.path, s.snapshot_time, s.modification_time,
       count(*) AS newer_landed
FROM snaps s JOIN snaps t ON s.feed = t.feed AND t.snapshot_time > s.snapshot_time
                          AND t.modification_time < s.modification_time
GROUP BY s.feed, s.path, s.snapshot_time, s.modification_time"""

DUPLICATE_SNAPSHOTS_SQL = _with(SNAPS) + """SELECT feed, path, snapshot_time,
       first(path ORDER BY snapshot_time) OVER (PARTITION BY feed, content) AS first_path,
       count(*) OVER (PARTITION BY feed, content) AS copies
FROM snaps WHERE trim(content) NOT IN ('', '[]')
QUALIFY count(*) OVER (PARTITION BY feed, content) >= 2"""

POLL_GAPS_SQL = _with(SNAPS) + """SELECT feed, prev AS gap_start, snapshot_time AS gap_end,
       CAST(epoch(snapshot_time) - epoch(prev) AS BIGINT) AS gap_seconds,
       CAST(round((epoch(snapshot_time) - epoch(prev)) / 30.0) AS BIGINT) - 1 AS missed_polls
FROM (SELECT feed, snapshot_time, lag(snapshot_time) OVER (PARTITION BY feed ORDER BY snapshot_time) AS prev
      FROM (SELECT DISTINCT feed, snapshot_time FROM snaps))
WHERE prev IS NOT NULL AND epoch(snapshot_time) - epoch(prev) > 45"""

FETCHED_COUNTS_SQL = """SELECT log_stream, timezone('UTC', log_time) AS log_time,
       CAST(regexp_extract(message, '^\\[INFO\\] Vehicles fetched: ([0-9]+)$', 1) AS BIGINT) AS vehicles
FROM poller_log WHERE regexp_matches(message, '^\\[INFO\\] Vehicles fetched: ([0-9]+)$')"""

POLL_ERROR_COUNTS_SQL = """SELECT log_stream,
       make_timestamp(CAST(floor(epoch(log_time) / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       split_part(message, ':', 1) AS kind, count(*) AS lines
FROM poller_log
WHERE log_group = '/transit/poller' AND NOT starts_with(message, '[INFO]')
  AND message <> 'Traceback (most recent call last):'
GROUP BY ALL"""

# Each feed's newest snapshot holding at least one report, as flat reports.
CHOSEN = f"""chosen AS (
  SELECT * FROM reports WHERE path IN (
    SELECT path FROM (
      SELECT path, row_number() OVER (PARTITION BY feed ORDER BY snapshot_time DESC, path) AS rn
      FROM counts WHERE reports > 0) WHERE rn = 1))"""

_REFRESH = _with(SNAPS, COUNTS, REPORTS, CHOSEN)

REFRESH_VEHICLE_LATEST_SQL = _REFRESH + f"""SELECT {FLAT_NAMES}, event_time AS last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC NULLS LAST, {_TIE_ORDER}) AS rn
  FROM chosen) WHERE rn = 1"""

REFRESH_ROUTE_METRICS_SQL = _REFRESH + """SELECT route_id, count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT trip_id) AS trip_count, avg(speed) AS avg_speed, max(speed) AS max_speed,
       min(speed) AS min_speed, max(event_time) AS last_update
FROM chosen GROUP BY route_id"""

REFRESH_TRIP_METRICS_SQL = _REFRESH + """SELECT trip_id, route_id, trip_start_time AS start_time,
       trip_start_date AS start_date, count(DISTINCT vehicle_id) AS vehicle_count,
       avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed,
       count(DISTINCT event_time) AS gps_points, max(event_time) AS last_update
FROM chosen GROUP BY trip_id, route_id, trip_start_time, trip_start_date"""

SERVE_DASHBOARD_SQL = f"""WITH latest AS ({REFRESH_VEHICLE_LATEST_SQL}),
routes AS ({REFRESH_ROUTE_METRICS_SQL}),
located AS (
  SELECT *, (epoch_us(TIMESTAMP '2025-06-02 15:00:00') - epoch_us(last_update)) / 1e6 AS age
  FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
v AS (SELECT count(DISTINCT vehicle_id) AS total_buses, count(*) FILTER (WHERE speed = 0) AS stopped,
             count(*) FILTER (WHERE age > 60) AS stale FROM located),
r AS (SELECT count(*) FILTER (WHERE avg_speed < 15) AS congested_routes,
             count(DISTINCT route_id) AS total_routes, {NETWORK_SPEED} AS avg_network_speed FROM routes),
k AS (SELECT total_buses, {pct('stopped', 'total_buses')} AS pct_stopped, {pct('stale', 'total_buses')} AS pct_stale,
             congested_routes, total_routes, avg_network_speed FROM v, r)
SELECT total_buses, pct_stopped, pct_stale, congested_routes, total_routes, avg_network_speed,
       {RISK} AS passenger_risk
FROM k"""

STREAM_POSITIONS_SQL = _with(SNAPS, REPORTS) + f"SELECT feed, snapshot_time, {FLAT_NAMES}, event_time FROM reports"

STREAM_HEARTBEAT_SQL = _with(SNAPS, COUNTS) + """SELECT feed,
       make_timestamp(CAST(floor(epoch(snapshot_time) / 30) * 30 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(epoch(snapshot_time) / 30) * 30 + 30 AS BIGINT) * 1000000) AS window_end,
       count(*) AS snapshots, CAST(sum(reports) AS BIGINT) AS reports
FROM counts GROUP BY ALL"""

STREAM_NETWORK_STATUS_SQL = _with(SNAPS, REPORTS) + f""", latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, snapshot_time, vehicle_id
                                 ORDER BY event_time DESC NULLS LAST, {_TIE_ORDER}) AS rn
    FROM reports) WHERE rn = 1),
located AS (
  SELECT *, (epoch_us(snapshot_time) - epoch_us(event_time)) / 1e6 AS age
  FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
routes AS (
  SELECT feed, snapshot_time, route_id, avg(speed) AS avg_speed
  FROM reports GROUP BY feed, snapshot_time, route_id),
v AS (SELECT feed, snapshot_time, count(DISTINCT vehicle_id) AS total_buses,
             count(*) FILTER (WHERE speed = 0) AS stopped, count(*) FILTER (WHERE age > 60) AS stale
      FROM located GROUP BY feed, snapshot_time),
r AS (SELECT feed, snapshot_time, count(*) FILTER (WHERE avg_speed < 15) AS congested_routes,
             count(DISTINCT route_id) AS total_routes
      FROM routes GROUP BY feed, snapshot_time),
k AS (SELECT feed, snapshot_time, coalesce(total_buses, 0) AS total_buses,
             {pct('coalesce(stopped, 0)', 'coalesce(total_buses, 0)')} AS pct_stopped,
             {pct('coalesce(stale, 0)', 'coalesce(total_buses, 0)')} AS pct_stale,
             congested_routes, total_routes
      FROM r LEFT JOIN v USING (feed, snapshot_time))
SELECT feed, snapshot_time, total_buses, pct_stopped, pct_stale, congested_routes, total_routes,
       {RISK} AS passenger_risk
FROM k"""

STREAM_REFRESH_TABLES_SQL = REFRESH_VEHICLE_LATEST_SQL

ARCHIVE_LANDING_SQL = _with(SNAPS, COUNTS) + """SELECT feed, date_trunc('hour', snapshot_time) AS hour, count(*) AS snapshots,
       count(*) FILTER (complete AND reports = 0) AS empty, count(*) FILTER (NOT complete) AS broken,
       CAST(sum(reports) AS BIGINT) AS reports
FROM counts GROUP BY ALL"""

# Every tick looks through all files that landed by then.
_PUBLISHED = ["""vehicles AS (
  SELECT path, count(DISTINCT vehicle_id) AS vehicles FROM reports GROUP BY path)""", """usable AS (
  SELECT c.*, v.vehicles FROM counts c JOIN vehicles v USING (path) WHERE reports > 0)""", """ticks AS (
  SELECT make_timestamp(30000000 * unnest(range(
    CAST(floor(epoch(min(modification_time)) / 30) AS BIGINT), CAST(ceil(epoch(max(modification_time)) / 30) AS BIGINT) + 1))) AS tick
  FROM usable)""", """published AS (
  SELECT * FROM ticks JOIN usable ON modification_time <= tick
  QUALIFY row_number() OVER (PARTITION BY feed, tick ORDER BY snapshot_time DESC, path) = 1)""", """changes AS (
  SELECT * FROM published QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY feed ORDER BY tick))"""]

REFRESH_TICK_LOG_SQL = _with(SNAPS, COUNTS, REPORTS, *_PUBLISHED) + """
SELECT feed, tick, snapshot_time, reports, vehicles, CAST(epoch(tick) - epoch(snapshot_time) AS BIGINT) AS age_seconds,
       CAST(epoch(lead(tick) OVER (PARTITION BY feed ORDER BY tick)) - epoch(tick) AS BIGINT) AS shown_seconds
FROM changes"""

PUBLISHED_VERSIONS_SQL = _with(SNAPS, COUNTS, REPORTS, *_PUBLISHED) + """
SELECT p.tick, count(DISTINCT p.feed) AS feeds, min(p.snapshot_time) AS oldest_snapshot, max(p.snapshot_time) AS newest_snapshot,
       count(DISTINCT {'v': r.vehicle_id}) AS vehicles, count(DISTINCT {'r': r.route_id}) AS routes,
       count(DISTINCT {'t': r.trip_id, 'r': r.route_id, 'h': r.trip_start_time, 'd': r.trip_start_date}) AS trips
FROM published p JOIN reports r USING (path) WHERE p.tick IN (SELECT tick FROM changes) GROUP BY p.tick"""

VEHICLE_SESSIONS_SQL = _with(SNAPS, REPORTS, """sent AS (
  SELECT * FROM reports WHERE vehicle_id IS NOT NULL AND event_time <= snapshot_time)""", """times AS (
  SELECT DISTINCT feed, vehicle_id, event_time FROM sent)""", """gaps AS (
  SELECT *, coalesce(epoch(event_time) - epoch(lag(event_time) OVER w) > 180, true) AS begins FROM times
  WINDOW w AS (PARTITION BY feed, vehicle_id ORDER BY event_time))""", """numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY feed, vehicle_id ORDER BY event_time) AS n FROM gaps)""") + """
SELECT feed, vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end, count(DISTINCT event_time) AS fixes,
       count(*) AS reports, count(DISTINCT trip_id) AS trips
FROM numbered JOIN sent USING (feed, vehicle_id, event_time) GROUP BY feed, vehicle_id, n"""

FEED_OUTAGES_SQL = _with(SNAPS, COUNTS, """times AS (
  SELECT DISTINCT feed, snapshot_time FROM counts WHERE reports > 0)""", """stretches AS (
  SELECT feed, snapshot_time AS outage_start, lead(snapshot_time) OVER (PARTITION BY feed ORDER BY snapshot_time) AS next
  FROM times)""", """outages AS (
  SELECT feed, outage_start, coalesce(next, TIMESTAMP '2025-06-02 15:00:00') AS outage_end, next IS NULL AS ongoing
  FROM stretches WHERE epoch(coalesce(next, TIMESTAMP '2025-06-02 15:00:00')) - epoch(outage_start) > 45)""", """lines AS (
  SELECT DISTINCT log_stream, timezone('UTC', log_time) AS log_time, message FROM poller_log
  WHERE log_group = '/transit/poller' AND NOT starts_with(message, '[INFO]')
    AND message <> 'Traceback (most recent call last):')""", """errors AS (
  SELECT DISTINCT h.feed, l.log_time, split_part(l.message, ':', 1) AS kind
  FROM lines l JOIN (SELECT log_stream, feed FROM poller_log JOIN snaps ON message = '[INFO] Uploaded to: ' || path) h
    USING (log_stream)
  WHERE NOT EXISTS (FROM lines e WHERE e.log_stream = l.log_stream AND e.message = l.message
                                   AND e.log_time = l.log_time - INTERVAL 15 SECOND))""") + """
SELECT feed, outage_start, outage_end, CAST(epoch(outage_end) - epoch(outage_start) AS BIGINT) AS outage_seconds, ongoing,
       (SELECT count(*) FROM counts c WHERE c.feed = o.feed AND c.snapshot_time > outage_start
          AND c.snapshot_time < outage_end AND complete) AS empty_polls,
       (SELECT count(*) FROM counts c WHERE c.feed = o.feed AND c.snapshot_time > outage_start
          AND c.snapshot_time < outage_end AND NOT complete) AS broken_polls,
       coalesce((SELECT list(DISTINCT kind ORDER BY kind) FROM errors e WHERE e.feed = o.feed AND log_time > outage_start
          AND log_time <= outage_end), []) AS errors
FROM outages o"""
