"""Reference SQL (DuckDB dialect) for :mod:`fleetbeat.plans.standardise`."""

from fleetbeat.plans.movement_sql import POLL
from fleetbeat.plans.reports_sql import flat_cte

_IDS = ", ".join(f"nullif(upper(trim({c}, ' ')), '') AS {c}" for c in ("route_id", "trip_id", "vehicle_id"))
_TEXTS = ", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in ("trip_start_time", "trip_start_date", "license_plate"))

STANDARDISE_REPORTS_SQL = f"""WITH {flat_cte(POLL)},
clean AS (
  SELECT feed, poll_time, event_time, {_IDS}, {_TEXTS},
         latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS placed,
         CASE WHEN placed THEN latitude END AS latitude, CASE WHEN placed THEN longitude END AS longitude,
         CASE WHEN speed >= 0 AND NOT isnan(speed) THEN speed END AS speed,
         CASE WHEN bearing BETWEEN 0 AND 360 THEN bearing END AS bearing
  FROM flat)
SELECT feed, route_id, trip_id, trip_start_time, trip_start_date, vehicle_id, license_plate, latitude, longitude, speed,
       bearing, event_time, min(poll_time) AS first_seen, count(*) AS copies
FROM clean GROUP BY ALL"""
