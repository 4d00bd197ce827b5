"""Reference SQL (DuckDB dialect) for the feed-health jobs in :mod:`fleetbeat.plans.health`."""

from fleetbeat.plans.landing_sql import SNAPS
from fleetbeat.plans.reports_sql import flat_cte, latest_cte

_POLL = ("try_strptime(regexp_extract(source_file, '/[^/]+/vehicle_positions_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), "
         "'%Y%m%dT%H%M%SZ') AS poll_time, nullif(regexp_extract(source_file, '/([^/]+)/[^/]*$', 1), '') AS feed, ")

FROZEN_TRANSPONDERS_SQL = f"""WITH {flat_cte(_POLL)}
SELECT feed, vehicle_id, event_time, latitude, longitude, count(DISTINCT round(epoch(poll_time) / 30)) AS polls,
       min(poll_time) AS first_poll, max(poll_time) AS last_poll,
       CAST(epoch(max(poll_time)) - epoch(min(poll_time)) AS BIGINT) AS frozen_seconds
FROM flat WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY feed, vehicle_id, event_time, latitude, longitude
HAVING count(DISTINCT round(epoch(poll_time) / 30)) >= 3"""

ROUTE_SPEED_TIMELINE_SQL = f"""WITH {flat_cte()}
SELECT route_id, make_timestamp(CAST(floor(epoch(event_time) / 300) * 300 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(epoch(event_time) / 300) * 300 + 300 AS BIGINT) * 1000000) AS window_end,
       count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
FROM flat WHERE event_time IS NOT NULL
GROUP BY ALL"""

FEED_LATENESS_SQL = f"""WITH {SNAPS}
SELECT feed, make_timestamp(CAST(floor(epoch(snapshot_time) / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       count(*) AS snapshots,
       quantile_cont(d, 0.5) AS p50_delay_seconds, quantile_cont(d, 0.9) AS p90_delay_seconds,
       max(d) AS max_delay_seconds
FROM (SELECT *, (epoch_us(modification_time) - epoch_us(snapshot_time)) / 1e6 AS d FROM snaps)
GROUP BY ALL"""

VEHICLE_DWELL_SQL = f"""WITH {flat_cte()}, {latest_cte()},
stopped_now AS (
  SELECT * FROM latest WHERE vehicle_id IS NOT NULL AND speed = 0 AND last_update IS NOT NULL),
last_moving AS (
  SELECT vehicle_id, max(event_time) AS last_moving FROM flat
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed <> 0 AND NOT isnan(speed)
  GROUP BY vehicle_id),
since AS (
  SELECT f.vehicle_id, min(f.event_time) AS stopped_since
  FROM flat f LEFT JOIN last_moving m USING (vehicle_id)
  WHERE f.vehicle_id IS NOT NULL AND f.event_time IS NOT NULL AND f.speed = 0
    AND (m.last_moving IS NULL OR f.event_time > m.last_moving)
  GROUP BY f.vehicle_id)
SELECT s.vehicle_id, s.route_id, s.trip_id, s.last_update, since.stopped_since,
       (epoch_us(s.last_update) - epoch_us(since.stopped_since)) / 1e6 AS dwell_seconds
FROM stopped_now s JOIN since USING (vehicle_id)"""

POSITION_JUMPS_SQL = f"""WITH {flat_cte()},
fixes AS (
  SELECT DISTINCT vehicle_id, event_time, latitude, longitude FROM flat
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
prev AS (
  SELECT *, max({{'t': event_time, 'lat': latitude, 'lon': longitude}}) OVER (
           PARTITION BY vehicle_id ORDER BY epoch_us(event_time)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM fixes),
d AS (
  SELECT vehicle_id, event_time, latitude, longitude, p.t AS prev_time, p.lat AS prev_latitude,
         p.lon AS prev_longitude,
         2 * 6371008.8 * asin(sqrt(pow(sin((radians(latitude) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(latitude))
             * pow(sin((radians(longitude) - radians(p.lon)) / 2), 2))) AS distance_m,
         (epoch_us(event_time) - epoch_us(p.t)) / 1e6 AS secs
  FROM prev WHERE p IS NOT NULL)
SELECT vehicle_id, event_time, latitude, longitude, prev_time, prev_latitude, prev_longitude, distance_m,
       distance_m / secs * 3.6 AS implied_kmh
FROM d WHERE distance_m > 1000 AND distance_m / secs * 3.6 > 150"""
