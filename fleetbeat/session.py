"""Session helpers: a configured SparkSession, the reporting clock and scratch folders."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting holding the dashboard clock: an ISO-8601 UTC time or "now".
AS_OF_CONF = "spark.fleetbeat.asOf"
# Clock used when the setting is absent: the close of the archived reporting window,
# so repeated runs over the same archive give the same ages.
DEFAULT_AS_OF = "2025-06-02T15:00:00Z"


def build_session(app_name: str = "fleetbeat", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A SparkSession with the settings these jobs assume: UTC session time zone,
    adaptive execution with partition coalescing and skew-join splitting."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Payloads and texts can be megabytes each; a Python worker holds a batch of them.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        # Partitioned writes with few partition values (clean/quarantine, feed folders)
        # keep one open writer per value instead of sorting each task's rows first.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def parse_utc(text: str) -> dt.datetime:
    """An ISO-8601 time (``Z`` or an offset; naive means UTC) as an aware datetime."""
    t = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def report_clock(spark: SparkSession, as_of=None) -> dt.datetime | float:
    """The ``as_of`` to use: the argument if given, else the session setting
    ``spark.fleetbeat.asOf`` ("now" for the wall clock), else :data:`DEFAULT_AS_OF`."""
    if as_of is not None:
        return as_of
    text = spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF)
    if text.strip().lower() == "now":
        return dt.datetime.now(dt.timezone.utc)
    return parse_utc(text)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Only a local session may fall back to a fresh temporary folder; on a cluster a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root and not sc.getCheckpointDir():
        # Named in the session only: DataFrame.checkpoint() reads the context's setting.
        sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fleetbeat-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/fleetbeat/{name}-{uuid.uuid4().hex[:12]}"
