"""Reading the monitor's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "packet_log",
    "packet_files",
    "packet_lines",
    "source_log",
    "traffic_sources",
    "traffic_profiles",
    "traffic_rules",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
