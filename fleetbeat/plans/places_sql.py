"""Reference SQL (DuckDB dialect) for :mod:`fleetbeat.plans.places` and
:mod:`fleetbeat.plans.paths`: all pairs of halts are compared, and runs are sorted whole.
"""

from fleetbeat.plans.movement_sql import ON_EARTH, POLL, metres
from fleetbeat.plans.reports_sql import flat_cte

STOP_PLACES_SQL = f"""WITH RECURSIVE {flat_cte()},
stood AS (SELECT DISTINCT vehicle_id, latitude, longitude, route_id FROM flat
          WHERE speed = 0 AND vehicle_id IS NOT NULL AND {ON_EARTH}),
halts AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT vehicle_id, latitude, longitude FROM stood)),
near AS MATERIALIZED (
  SELECT a.id, b.id AS other, b.vehicle_id FROM halts a JOIN halts b ON abs(a.latitude - b.latitude) < 0.0003
  WHERE {metres('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 30),
cores AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING count(DISTINCT vehicle_id) >= 3),
linked AS MATERIALIZED (SELECT id, other FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)),
reached AS (SELECT id, id AS place FROM cores UNION SELECT l.other, r.place FROM reached r JOIN linked l USING (id)),
places AS (SELECT id, min(place) AS place FROM reached GROUP BY id),
members AS (SELECT DISTINCT n.id, p.place, n.id IN (FROM cores) AS core FROM near n JOIN places p ON n.other = p.id)
SELECT avg(latitude) FILTER (core) AS latitude, avg(longitude) FILTER (core) AS longitude, count(*) FILTER (core) AS cores,
       count(*) AS halts, count(DISTINCT vehicle_id) AS vehicles, any_value(routes) AS routes
FROM members JOIN halts USING (id) JOIN (
  SELECT place, count(DISTINCT route_id) AS routes FROM members JOIN halts USING (id) JOIN stood USING (vehicle_id, latitude, longitude)
  GROUP BY place) USING (place)
GROUP BY place"""

_STAYS = f"""{flat_cte(POLL)},
seen AS (
  SELECT route_id, trip_id, vehicle_id, poll_time,
         min({{'y': CAST(floor(latitude * 128) AS INT), 'x': CAST(floor(longitude * 128) AS INT)}}) AS cell
  FROM flat WHERE route_id IS NOT NULL AND trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND poll_time IS NOT NULL AND {ON_EARTH}
  GROUP BY ALL),
stays AS (
  SELECT *, lag(cell) OVER (PARTITION BY route_id, trip_id, vehicle_id ORDER BY poll_time) AS came_from FROM seen
  QUALIFY came_from IS NULL OR came_from != cell)"""

# The ends of the usual paths; the chain between them is a matter of search.
PATH_ENDS_SQL = f"""WITH {_STAYS},
ends AS (SELECT route_id, min_by(cell, poll_time) AS s, max_by(cell, poll_time) AS e FROM stays GROUP BY route_id, trip_id, vehicle_id),
starts AS (SELECT route_id, s FROM ends GROUP BY route_id, s QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, s) = 1),
stops AS (SELECT route_id, e FROM ends GROUP BY route_id, e QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, e) = 1)
SELECT route_id, count(*) AS runs, any_value(starts.s.y || ',' || starts.s.x) AS start_cell,
       any_value(stops.e.y || ',' || stops.e.x) AS end_cell
FROM ends JOIN starts USING (route_id) JOIN stops USING (route_id) GROUP BY route_id"""

PASSENGER_WAITS_SQL = f"""WITH {_STAYS},
passes AS (
  SELECT DISTINCT route_id, came_from, cell, passed FROM (
    SELECT route_id, came_from, cell, min(poll_time) AS passed FROM stays WHERE came_from IS NOT NULL
    GROUP BY route_id, trip_id, vehicle_id, came_from, cell)),
gaps AS (SELECT *, CAST(epoch(passed) - epoch(lag(passed) OVER (PARTITION BY route_id, came_from, cell ORDER BY passed)) AS BIGINT) AS gap
         FROM passes)
SELECT route_id, came_from.y || ',' || came_from.x AS from_cell, cell.y || ',' || cell.x AS to_cell, count(*) AS passes,
       avg(gap) AS avg_gap, max(gap) AS longest_gap, sum(gap * gap) / (2 * sum(gap)) AS avg_wait,
       sum(gap * gap) / (2 * sum(gap)) - avg(gap) / 2 AS excess_wait
FROM gaps GROUP BY route_id, came_from, cell HAVING count(*) >= 3"""
