"""The paths that routes usually take, and how long passengers wait along them.

The map is cut into square cells. A run (one vehicle on one trip of a route) becomes its
track, the cells it was seen in by poll time, and a step is the move from one cell of a track
to the next.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbeat.operators.ordering import DAY_MICROS, max_before
from fleetbeat.plans.movement import CELLS_PER_DEGREE, on_earth, polled_reports
from fleetbeat.session import scratch_path
from fleetbeat.sources.shipping import ship_package

RUN = ["route_id", "trip_id", "vehicle_id"]


def cell_name(cell: Column | str) -> Column:
    return F.concat_ws(",", F.col(f"{cell}.y"), F.col(f"{cell}.x"))


def run_stays(polled: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Each stay of a run in a cell: :data:`RUN`, ``cell``, ``since`` (the poll that first shows
    it) and ``came_from``, the cell before (NULL at the start).

    Polls are compared within each day first. Only those that begin a day or show another cell
    than the poll before are then put in order for the whole run.
    """
    at = F.struct(F.floor(F.col("latitude") * per_degree).alias("y"), F.floor(F.col("longitude") * per_degree).alias("x"))
    seen = (polled.where(on_earth()).dropna(subset=RUN)
            .select(*RUN, "poll_time", at.alias("cell"), F.floor(F.unix_micros("poll_time") / DAY_MICROS).alias("day")))
    in_day = Window.partitionBy(*RUN, "day").orderBy("poll_time", "cell")
    for value in ("poll_time", "cell"):  # the smallest cell of each poll, then the polls with a new cell
        seen = seen.withColumn("last", F.lag(value).over(in_day)).where(F.col("last").isNull() | (F.col("last") != F.col(value)))
    came_from = F.lag("cell").over(Window.partitionBy(*RUN).orderBy("poll_time"))
    # Dropped only now, reports without a poll time do not have it worked out twice for all others.
    return (seen.where("poll_time is not null").withColumn("came_from", came_from).where("came_from is null or came_from != cell")
            .select(*RUN, "cell", F.col("poll_time").alias("since"), "came_from"))


def _cheapest(steps: dict, start: str, end: str) -> tuple[list[str] | None, float | None]:
    """The cheapest chain of steps between two cells, and its cost."""
    best, queue = {}, [(0.0, start, None)]
    while queue:
        cost, cell, before = heapq.heappop(queue)
        if cell in best:
            continue
        best[cell] = before
        if cell == end:
            path = []
            while cell is not None:
                path.append(cell)
                cell = best[cell]
            return path[::-1], cost
        for to, more in steps.get(cell, ()):
            if to not in best:
                heapq.heappush(queue, (cost + more, to, cell))
    return None, None


def _route_path(table: pa.Table) -> pa.Table:
    steps = defaultdict(list)
    for a, b, runs in zip(*(table.column(c).to_pylist() for c in ("from_cell", "to_cell", "step_runs"))):
        if a is not None:
            steps[a].append((b, 1 / runs))
    row = table.slice(0, 1)
    path, cost = _cheapest(steps, row.column("start_cell")[0].as_py(), row.column("end_cell")[0].as_py())
    return (row.select(["route_id", "runs", "start_cell", "end_cell"])
            .append_column("path", pa.array([path], pa.list_(pa.string()))).append_column("cost", pa.array([cost], pa.float64())))


def cheapest_paths(stays: DataFrame) -> DataFrame:
    """The usual path of each route: ``route_id, runs, start_cell, end_cell, path, cost``.

    A step costs less the more runs take it, so rare detours are left out. The path is the
    cheapest chain of steps from the cell where most tracks begin to the one where most end;
    it is NULL if no chain leads there. A route's steps, without their runs, are no more than
    the cells of its map and the ways between them.
    """
    ship_package(stays.sparkSession)
    ends = stays.groupBy(*RUN).agg(F.min_by("cell", "since").alias("start"), F.max_by("cell", "since").alias("end"))
    counted = (ends.select("route_id", F.explode(F.create_map(F.lit("start"), "start", F.lit("end"), "end")).alias("which", "cell"))
               .groupBy("route_id", "which", "cell").agg(F.count(F.lit(1)).alias("n")))

    def usual(which: str) -> Column:
        return F.min(F.when(F.col("which") == which, F.struct(-F.col("n"), "cell"))).alias(which)

    routes = (counted.groupBy("route_id").agg(F.sum(F.when(F.col("which") == "start", F.col("n"))).alias("runs"), usual("start"), usual("end"))
              .select("route_id", "runs", cell_name("start.cell").alias("start_cell"), cell_name("end.cell").alias("end_cell")))
    steps = (stays.where("came_from is not null").select(*RUN, "came_from", "cell").distinct()
             .groupBy("route_id", "came_from", "cell").agg(F.count(F.lit(1)).alias("step_runs"))
             .select("route_id", cell_name("came_from").alias("from_cell"), cell_name("cell").alias("to_cell"), "step_runs"))
    # Steps are few bytes but long to search: a number of tasks keeps Spark from merging them by size.
    tasks = 4 * stays.sparkSession.sparkContext.defaultParallelism
    return (routes.join(steps, "route_id", "left").repartition(tasks, "route_id").groupBy("route_id").applyInArrow(
        _route_path, "route_id string, runs bigint, start_cell string, end_cell string, path array<string>, cost double"))


def step_waits(stays: DataFrame, min_passes: int = 3) -> DataFrame:
    """How long passengers wait for a route's next bus at each step: ``route_id, from_cell,
    to_cell, passes, avg_gap, longest_gap, avg_wait, excess_wait`` (seconds).

    A run passes a step when it first takes it. Passengers come at any time, so long gaps
    catch more of them: the mean wait is the sum of squared gaps over twice their sum, and
    what it exceeds half the mean gap by is due to uneven service.
    """
    step = ["route_id", "came_from", "cell"]
    passes = (stays.where("came_from is not null").groupBy(*RUN, "came_from", "cell").agg(F.min("since").alias("passed"))
              .select(*step, F.unix_seconds("passed").alias("t")).distinct().withColumn("micros", F.col("t") * 1_000_000))
    gap = F.col("t") - F.col("last")
    gaps = max_before(passes, step, "micros", "t", "last").withColumn("gap", gap)
    wait = F.sum(F.col("gap") * F.col("gap")) / (2 * F.sum("gap"))
    return (gaps.groupBy(*step)
            .agg(F.count(F.lit(1)).alias("passes"), F.avg("gap").alias("avg_gap"), F.max("gap").alias("longest_gap"), wait.alias("avg_wait"))
            .where(F.col("passes") >= min_passes)
            .select("route_id", cell_name("came_from").alias("from_cell"), cell_name("cell").alias("to_cell"), "passes", "avg_gap",
                    "longest_gap", "avg_wait", (F.col("avg_wait") - F.col("avg_gap") / 2).alias("excess_wait")))


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch_path(spark, "stays")  # read several times
    run_stays(polled_reports(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def usual_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual path of every route in the report archive."""
    return cheapest_paths(_stays(spark, data_dir))


def passenger_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits for the next bus, place by place, for every route in the report archive."""
    return step_waits(run_stays(polled_reports(spark, data_dir)))
