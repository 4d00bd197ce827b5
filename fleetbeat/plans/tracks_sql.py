"""Reference SQL (DuckDB dialect) for :mod:`fleetbeat.plans.arrivals` and
:mod:`fleetbeat.plans.lost_ids`: every start meets all later fixes of its vehicle, and every
lost report all missing vehicles of its file.
"""

from fleetbeat.plans.movement_sql import ON_EARTH, POLL, metres
from fleetbeat.plans.reports_sql import flat_cte

# The journeys that arrivals are estimated for; the estimates are a matter of learning.
JOURNEYS_SQL = f"""WITH {flat_cte(POLL)},
fixes AS (
  SELECT vehicle_id, poll_time, min({{'lat': latitude, 'lon': longitude, 'route': route_id}}) AS p FROM flat
  WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND poll_time IS NOT NULL AND {ON_EARTH} GROUP BY ALL),
asked AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-02 14:00:00', TIMESTAMP '2025-06-02 14:55:00', INTERVAL 5 MINUTE)) AS asked_at),
starts AS (
  SELECT vehicle_id, asked_at, max(poll_time) AS start_time, max_by(p, poll_time) AS s FROM fixes JOIN asked ON poll_time <= asked_at
  GROUP BY ALL HAVING max(poll_time) >= asked_at - INTERVAL 60 SECOND)
SELECT vehicle_id, asked_at, s.route AS route_id, start_time,
       CAST(epoch(min(poll_time)) - epoch(start_time) AS BIGINT) AS travel_seconds
FROM starts JOIN fixes USING (vehicle_id) WHERE poll_time > start_time AND {metres('s.lat', 's.lon', 'p.lat', 'p.lon')} >= 1000
GROUP BY vehicle_id, asked_at, s, start_time"""

RECOVERED_VEHICLE_IDS_SQL = f"""WITH {flat_cte(POLL)},
placed AS (SELECT * FROM flat WHERE {ON_EARTH} AND poll_time IS NOT NULL),
lost AS (SELECT DISTINCT source_file, feed, poll_time, latitude, longitude, trip_id FROM placed WHERE vehicle_id IS NULL),
files AS (SELECT DISTINCT source_file, feed, poll_time FROM lost),
missing AS (
  SELECT f.source_file, p.vehicle_id, p.poll_time AS seen, p.latitude AS lat, p.longitude AS lon, p.trip_id AS last_trip
  FROM files f JOIN placed p ON p.feed = f.feed AND p.poll_time < f.poll_time AND p.poll_time >= f.poll_time - INTERVAL 60 SECOND
  WHERE p.vehicle_id IS NOT NULL
    AND NOT EXISTS (FROM flat o WHERE o.source_file = f.source_file AND o.vehicle_id = p.vehicle_id)
  QUALIFY row_number() OVER (PARTITION BY f.source_file, p.vehicle_id
                             ORDER BY p.poll_time DESC, p.latitude, p.longitude, p.trip_id NULLS LAST) = 1),
pairs AS (SELECT *, {metres('latitude', 'longitude', 'lat', 'lon')} AS m FROM lost JOIN missing USING (source_file)),
best AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, latitude, longitude, trip_id ORDER BY round(m, 6), vehicle_id) AS choice,
         row_number() OVER (PARTITION BY source_file, vehicle_id ORDER BY round(m, 6), latitude, longitude, trip_id NULLS LAST) AS chosen
  FROM pairs)
SELECT source_file, latitude, longitude, trip_id, vehicle_id, m AS distance_m, trip_id = last_trip AS same_trip
FROM best WHERE choice = 1 AND chosen = 1 AND m * 3.6 <= 150 * (epoch(poll_time) - epoch(seen))"""
