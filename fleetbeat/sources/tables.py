"""Readers for the Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder. Column selection and filters applied later are pushed
    into the Parquet scan by Catalyst (nested fields too)."""
    return spark.read.parquet(table_path(data_dir, name))


def vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position reports as read from landed snapshots: ``source_file, file_modified,
    trip, vehicle, position, timestamp``."""
    return read_table(spark, data_dir, "vehicle_reports")


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder as a table: ``path, modification_time, length, content``."""
    return read_table(spark, data_dir, "snapshot_files")


def feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw protobuf feed messages: ``path, modification_time, length, content``."""
    return read_table(spark, data_dir, "feed_payloads")


def poller_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped poller and launcher log lines: ``log_time, log_group, log_stream, message``."""
    return read_table(spark, data_dir, "poller_log")
