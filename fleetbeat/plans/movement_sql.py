"""Reference SQL (DuckDB dialect) for the jobs in :mod:`fleetbeat.plans.movement`.

The statements are brute force where the jobs are not: bunched buses are looked for among
all pairs of a file, and areas grow cell by cell.
"""

from fleetbeat.plans.reports_sql import flat_cte, latest_cte

POLL = ("try_strptime(regexp_extract(source_file, '/[^/]+/vehicle_positions_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), "
         "'%Y%m%dT%H%M%SZ') AS poll_time, nullif(regexp_extract(source_file, '/([^/]+)/[^/]*$', 1), '') AS feed, ")
ON_EARTH = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"


def metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371000 * asin(sqrt(least(1, pow(sin((radians({lat1}) - radians({lat2})) / 2), 2) + cos(radians({lat1}))"
            f" * cos(radians({lat2})) * pow(sin((radians({lon1}) - radians({lon2})) / 2), 2))))")


DEPARTURE_DELAYS_SQL = f"""WITH {flat_cte(POLL)},
planned AS (
  SELECT *, try_strptime(trip_start_date, '%Y%m%d') + to_seconds(
              3600 * (5 + CAST(trip_start_time[1:2] AS INT)) + 60 * CAST(trip_start_time[4:5] AS INT)
              + CAST(trip_start_time[7:8] AS INT)) AS scheduled_start
  FROM flat WHERE trip_id IS NOT NULL AND regexp_full_match(trip_start_date, '[0-9]{{8}}')
    AND regexp_full_match(trip_start_time, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')),
trips AS (
  SELECT feed, trip_id, trip_start_date AS start_date, trip_start_time AS start_time, min(route_id) AS route_id,
         scheduled_start, min(CASE WHEN speed > 0 AND NOT isnan(speed) THEN poll_time END) AS departed
  FROM planned WHERE scheduled_start IS NOT NULL GROUP BY ALL)
SELECT t.*, CAST(epoch(departed) - epoch(scheduled_start) AS BIGINT) AS delay_seconds
FROM trips t JOIN (SELECT feed, min(poll_time) AS first_poll FROM flat GROUP BY feed) USING (feed)
WHERE scheduled_start >= first_poll"""

TRIP_RUNS_SQL = f"""WITH {flat_cte()},
fixes AS (
  SELECT vehicle_id, trip_id, trip_start_date, event_time, min({{'lat': latitude, 'lon': longitude}}) AS pos,
         count(*) FILTER (speed >= 0 AND NOT isnan(speed)) AS speeds,
         sum(speed) FILTER (speed >= 0 AND NOT isnan(speed)) AS speed_sum
  FROM flat WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND event_time IS NOT NULL AND {ON_EARTH}
  GROUP BY ALL),
steps AS (
  SELECT *, lag(pos) OVER w AS last_pos, epoch(event_time) - epoch(lag(event_time) OVER w) AS seconds FROM fixes
  WINDOW w AS (PARTITION BY vehicle_id, trip_id, trip_start_date ORDER BY event_time)),
legs AS (SELECT *, {metres('pos.lat', 'pos.lon', 'last_pos.lat', 'last_pos.lon')} / 1000 AS km, seconds / 3600 AS hours FROM steps)
SELECT vehicle_id, trip_id, trip_start_date, count(*) AS fixes, min(event_time) AS first_fix, max(event_time) AS last_fix,
       coalesce(sum(km) FILTER (km / hours <= 150), 0) AS distance_km,
       sum(km) FILTER (km / hours <= 150) / sum(hours) FILTER (km / hours <= 150) AS travel_kmh,
       count(*) FILTER (km / hours > 150) AS skipped_legs, sum(speed_sum) / nullif(sum(speeds), 0) AS reported_speed
FROM legs GROUP BY ALL"""

CONGESTION_AREAS_SQL = f"""WITH RECURSIVE {flat_cte(POLL)},
placed AS (
  SELECT date_trunc('hour', poll_time) AS hour, CAST(floor(latitude * 128) AS INT) AS y,
         CAST(floor(longitude * 128) AS INT) AS x, vehicle_id, speed
  FROM flat WHERE {ON_EARTH} AND speed >= 0 AND NOT isnan(speed) AND poll_time IS NOT NULL),
jammed AS (SELECT hour, y, x FROM placed GROUP BY ALL HAVING round(avg(speed), 6) < 15),
reached AS (
  SELECT hour, y, x, y AS y0, x AS x0 FROM jammed
  UNION
  SELECT j.hour, j.y, j.x, r.y0, r.x0 FROM reached r JOIN jammed j
  ON j.hour = r.hour AND abs(j.y - r.y) + abs(j.x - r.x) = 1),
areas AS (SELECT hour, y, x, min({{'y': y0, 'x': x0}}) AS area FROM reached GROUP BY ALL)
SELECT hour, min(y) / 128.0 AS south, min(x) / 128.0 AS west, (max(y) + 1) / 128.0 AS north, (max(x) + 1) / 128.0 AS east,
       count(DISTINCT (y, x)) AS cells, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
FROM placed JOIN areas USING (hour, y, x) GROUP BY hour, area"""

BUNCHED_BUSES_SQL = f"""WITH {flat_cte()}, {latest_cte('source_file')},
buses AS (
  SELECT *, regexp_extract(source_file, '/([^/]+)/[^/]*$', 1) AS feed,
         try_strptime(regexp_extract(source_file, '_([0-9]{{8}}T[0-9]{{6}}Z)\\.json$', 1), '%Y%m%dT%H%M%SZ') AS poll_time
  FROM latest WHERE vehicle_id IS NOT NULL AND speed > 0 AND NOT isnan(speed) AND {ON_EARTH}),
pairs AS (
  SELECT a.feed, a.route_id, a.vehicle_id, b.vehicle_id AS other_vehicle_id, a.poll_time,
         {metres('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS metres
  FROM buses a JOIN buses b ON a.source_file = b.source_file AND a.route_id = b.route_id AND a.vehicle_id < b.vehicle_id)
SELECT feed, route_id, vehicle_id, other_vehicle_id, count(DISTINCT floor(epoch(poll_time) / 30)) AS polls,
       min(poll_time) AS first_seen, max(poll_time) AS last_seen, min(metres) AS nearest_m
FROM pairs WHERE metres <= 200 GROUP BY ALL"""
