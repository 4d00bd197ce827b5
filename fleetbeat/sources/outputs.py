"""Publishing the derived tables: Parquet, one headed CSV file each, and SQL views.

Layout under an output root: ``parquet/<name>`` and ``csv/<name>``; each write
replaces the previous output of that table. Tables that belong together are published as one
version (:func:`publish_tables`), with that layout inside: readers then never mix tables of
different refreshes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.sources import versions

TABLE_NAMES = ("vehicle_latest", "route_metrics", "trip_metrics")
VIEW_SUFFIX = "_parquet"


def parquet_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/parquet/{name}"


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/csv/{name}"


def write_parquet(df: DataFrame, root: str, name: str) -> str:
    """Overwrite ``<root>/parquet/<name>``."""
    path = parquet_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, root: str, name: str, single_file: bool = True) -> str:
    """Overwrite ``<root>/csv/<name>`` with a headed CSV.

    ``single_file`` funnels the rows into one writer task so the folder holds one CSV
    file; use it for the published tables, whose size is bounded by the fleet (one row
    per vehicle, route or trip of the newest snapshots), not by the report history.
    """
    out = df.repartition(1) if single_file else df
    path = csv_path(root, name)
    out.write.mode("overwrite").option("header", "true").csv(path)
    return path


def versions_root(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def publish_tables(tables: dict[str, DataFrame], version: str, csv: bool = True) -> None:
    """Write each table of a new version as Parquet and one headed CSV. Readers see it once
    :meth:`~fleetbeat.sources.versions.VersionWriter.finish` is called."""
    for name, df in tables.items():
        written = df.sparkSession.read.parquet(write_parquet(df, version, name))
        if csv:
            write_csv(written, version, name)


def newest_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The tables of the newest version under ``root``, or those written to ``root`` itself if
    nothing was published there as a version."""
    _, version = versions.newest_version(spark, versions_root(root))
    return {name: spark.read.parquet(parquet_path(version or root, name)) for name in names}


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Expose the newest published tables to SQL as ``<name>_parquet`` temp views."""
    frames = newest_tables(spark, root, names)
    for name, df in frames.items():
        df.createOrReplaceTempView(name + VIEW_SUFFIX)
    return frames
