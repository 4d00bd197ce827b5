"""Reference SQL (DuckDB dialect) for :mod:`fleetbeat.plans.speeds` and
:mod:`fleetbeat.plans.job_steps`: every cut of a series is tried, and percentiles are exact.
"""

from fleetbeat.plans.movement_sql import POLL
from fleetbeat.plans.reports_sql import flat_cte

ROUTE_SLOWDOWNS_SQL = f"""WITH {flat_cte(POLL)},
series AS (
  SELECT route_id, make_timestamp(CAST(floor(epoch(poll_time) / 300) AS BIGINT) * 300000000) AS start, avg(speed) AS kmh
  FROM flat WHERE route_id IS NOT NULL AND poll_time IS NOT NULL AND speed >= 0 AND NOT isnan(speed) GROUP BY ALL),
cuts AS (
  SELECT c.route_id, c.start AS changed_at, count(*) AS windows, avg(s.kmh) FILTER (s.start < c.start) AS before_kmh,
         avg(s.kmh) FILTER (s.start >= c.start) AS after_kmh, count(*) FILTER (s.start < c.start) AS n,
         1 - (coalesce(var_pop(s.kmh) FILTER (s.start < c.start), 0) * count(*) FILTER (s.start < c.start)
              + var_pop(s.kmh) FILTER (s.start >= c.start) * count(*) FILTER (s.start >= c.start)) / (var_pop(s.kmh) * count(*)) AS clarity
  FROM series c JOIN series s USING (route_id) GROUP BY ALL HAVING max(s.kmh) > min(s.kmh))
SELECT route_id, windows, changed_at, before_kmh, after_kmh, clarity FROM cuts WHERE n >= 3 AND windows - n >= 3
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY round(clarity, 9) DESC, changed_at) = 1"""

# Each speed with its route and period, to judge percentiles by.
PERIOD_SPEEDS_SQL = f"""WITH {flat_cte(POLL)}
SELECT route_id, period, date_trunc(period, poll_time) AS period_start, speed
FROM flat, (VALUES ('hour'), ('day')) t(period) WHERE speed >= 0 AND NOT isnan(speed) AND poll_time IS NOT NULL"""

DASHBOARD_LAG_SQL = """WITH done AS (
  SELECT *, regexp_extract(input, '/([^/]+)/[^/]*$', 1) AS feed,
         strptime(regexp_extract(input, '_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), '%Y%m%dT%H%M%SZ') AS taken,
         timezone('UTC', ended_at) AS ended
  FROM job_steps WHERE state = 'COMPLETED')
SELECT step_id, feed, taken AS snapshot_time, ended AS published_at,
       epoch(timezone('UTC', modification_time)) - epoch(taken) AS landing_seconds, epoch(started_at) - epoch(submitted_at) AS waiting_seconds,
       epoch(ended_at) - epoch(started_at) AS running_seconds, epoch(ended) - epoch(taken) AS published_age,
       coalesce(epoch(lead(ended) OVER w), 1748876400) - epoch(taken) AS replaced_age,
       coalesce(taken < lag(taken) OVER w, false) AS went_back
FROM done LEFT JOIN snapshot_files ON path = input WINDOW w AS (PARTITION BY feed ORDER BY ended_at, step_id)"""

LAUNCHER_PICKS_SQL = """WITH snaps AS (
  SELECT path, timezone('UTC', modification_time) AS landed, regexp_extract(path, '/([^/]+)/[^/]*$', 1) AS feed,
         try_strptime(regexp_extract(path, '/vehicle_positions_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), '%Y%m%dT%H%M%SZ') AS taken
  FROM snapshot_files),
jobs AS (
  SELECT step_id, regexp_extract(input, '/([^/]+)/[^/]*$', 1) AS feed, timezone('UTC', submitted_at) AS submitted_at, input AS picked,
         try_strptime(regexp_extract(input, '/vehicle_positions_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), '%Y%m%dT%H%M%SZ') AS picked_time
  FROM job_steps),
found AS (
  SELECT j.*, s.path AS newest, CAST(epoch(s.taken) - epoch(picked_time) AS BIGINT) AS behind_seconds
  FROM jobs j LEFT JOIN snaps s ON s.feed = j.feed AND s.taken IS NOT NULL AND s.landed <= j.submitted_at
  QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY s.taken DESC NULLS LAST, s.path) = 1)
SELECT step_id, feed, submitted_at, picked, newest, behind_seconds,
       CASE WHEN NOT EXISTS (FROM snaps s WHERE s.path = picked AND taken IS NOT NULL AND s.landed <= submitted_at) THEN 'not landed'
            WHEN behind_seconds = 0 THEN 'newest' ELSE 'behind' END AS verdict,
       EXISTS (FROM poller_log WHERE log_group = '/transit/launcher' AND starts_with(message, '{') AND contains(message, '"' || step_id || '"')) AS logged
FROM found"""
