"""A table from 64-bit hashes to numbers that all workers share, too large to send to each."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.kneser_ney import sorted_lookup
from fleetbeat.llm.shared_arrays import open_array, save_array
from fleetbeat.session import scratch_path
from fleetbeat.sources.shipping import ship_package


class SharedNumbers:
    """Written by Spark tasks from ``rows`` (distinct ``key`` and ``number``, both BIGINT) to
    sorted arrays in the session's checkpoint folder; workers map those into memory."""

    def __init__(self, rows: DataFrame, name: str):
        spark = rows.sparkSession
        ship_package(spark)
        self.folder = folder = scratch_path(spark, name)
        self.shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

        def write(part: pa.Table) -> pa.Table:
            shard, keys = part["shard"][0].as_py(), part["key"].to_numpy()
            order = np.argsort(keys)
            save_array(folder, f"keys-{shard}", keys[order])
            save_array(folder, f"numbers-{shard}", part["number"].to_numpy()[order])
            return pa.table({"size": [len(keys)]})

        self.size = (rows.select(F.pmod("key", F.lit(self.shards)).cast("int").alias("shard"), "key", "number")
                     .groupBy("shard").applyInArrow(write, "size long").agg(F.sum("size")).first()[0] or 0)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "arrays"}

    @cached_property
    def arrays(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [tuple(open_array(self.folder, f"{name}-{i}", np.int64) for name in ("keys", "numbers"))
                for i in range(self.shards)]

    def get(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each hash, 0 for those not in the table."""
        found, shard = np.zeros(len(wanted), np.int64), wanted % self.shards
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part):
                keys, numbers = self.arrays[shard[part[0]]]
                at, known = sorted_lookup(keys, wanted[part])
                found[part[known]] = numbers[at[known]]
        return found
