"""A table that micro-batches add to, without growing with their number.

Streams count things per key and time: reports per window, fixes per vehicle. Rows of one key
can come in many micro-batches, and a file may land hours late. :class:`MergedTable` merges
the rows of each batch with the stored ones. A watermark on their time, ``late_after`` behind
the newest row, keeps the running part small: whole hours behind it move to an archive with
one folder per hour. Later rows of such an hour wait in the running part and are merged into
the archive when the next hour closes, so no row is ever dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.sources import versions

PERIOD_SECONDS = 3600


class MergedTable:
    """Rows under ``root`` with a timestamp column ``time``; ``merge`` turns rows of the same
    keys into one and keeps the columns. One stream writes to it, which a restart from its
    checkpoint continues: batches that are already stored do not count again. A stream with
    another checkpoint reads all files anew, so it may only go on with a table in which the
    same rows do no harm twice (``repeatable``)."""

    def __init__(self, root: str, time: str, merge: Callable[[DataFrame], DataFrame], late_after: int = 600,
                 repeatable: bool = False):
        self.root, self.time, self.merge, self.late_after = root.rstrip("/"), time, merge, late_after
        self.repeatable = repeatable
        self.versions = versions.VersionWriter(f"{self.root}/running")
        self.archived: set[str] = set()
        self.replaced: list[str] = []

    def _latest(self, spark: SparkSession) -> tuple[str | None, dict]:
        _, version = versions.newest_version(spark, self.versions.root)
        return version, versions.read_note(spark, version) if version else {
            "stream": None, "batch": -1, "closed_before": 0, "archive": {}}

    def _archive(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        return spark.read.parquet(*parts)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merges the rows of a micro-batch into the table."""
        spark = rows.sparkSession
        previous, note = self._latest(spark)
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        if previous and note["stream"] != stream:
            if not self.repeatable:
                raise RuntimeError(f"{self.root} belongs to a stream with another checkpoint")
            note["batch"] = -1
        if batch_id <= note["batch"]:
            return
        version = self.versions.begin(spark)
        rows.write.parquet(f"{version}/added")
        added = spark.read.parquet(f"{version}/added")
        running = self.merge(spark.read.parquet(f"{previous}/running").unionByName(added) if previous else added)
        period = F.floor(F.unix_seconds(self.time) / PERIOD_SECONDS)
        newest = added.agg(F.max(F.unix_seconds(self.time))).first()[0]
        closed_before = max(note["closed_before"], ((newest or 0) - self.late_after) // PERIOD_SECONDS)
        removable = self.replaced
        if closed_before > note["closed_before"]:
            closing = running.where(period < closed_before)
            hours = [str(r[0]) for r in closing.select(period).distinct().collect()]
            stored = [note["archive"][h] for h in hours if h in note["archive"]]
            if stored:
                closing = self.merge(closing.unionByName(self._archive(spark, stored)))
            if hours:
                folder = f"{self.root}/archive/{uuid.uuid4().hex[:12]}"
                closing.withColumn("_period", period).repartition("_period").write.partitionBy("_period").parquet(folder)
                note["archive"] |= {h: f"{folder}/_period={h}" for h in hours}
            # Replaced hours go one closing later, as a reader may still be busy with them.
            self.replaced = [p for p in stored if p in self.archived]
            self.archived |= {note["archive"][h] for h in hours}
            running = running.where(period >= closed_before)
        running.write.parquet(f"{version}/running")
        self.versions.finish(spark, version, {**note, "stream": stream, "batch": batch_id, "closed_before": closed_before})
        if removable is not self.replaced:
            for part in removable:
                versions.remove(spark, part)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows as of the last finished batch; an empty table of ``schema`` before the first."""
        version, note = self._latest(spark)
        if not version:
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(f"{version}/running")
        if note["archive"]:
            rows = self.merge(rows.unionByName(self._archive(spark, list(note["archive"].values()))))
        return rows
