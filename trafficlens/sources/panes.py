"""The table of volumes per minute, kept up to date as packets are stored.

It is partitioned by day.  A batch is merged into the days that its packets belong to, late
ones included, and no other day is read or written.  Each day also lists the batches that
it holds, in the same files as their sums, so both are replaced at once: a batch that comes
again, even after it was broken off between two days, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros
from trafficlens.operators.keys import stack_dimensions
from trafficlens.operators.volume import units_to_kb
from trafficlens.sources.results import replace_partitions

MERGED = "merged batch"  # the dimension of the rows that list a day's batches
SCHEMA = "minute_start TIMESTAMP, dimension STRING, key STRING, packets BIGINT, kb DECIMAL(38,6), day STRING"
PANE = ["day", "minute_start", "dimension", "key"]


def minute_sums(packets: DataFrame) -> DataFrame:
    """Packets and exact volume per minute, dimension and key; null keys and sizes are left out."""
    minute = floor_micros(micros("ts"), 60 * MICROS)
    # days of UTC in any session
    day = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minute / (86_400 * MICROS)).cast("int")), "yyyy-MM-dd")
    return stack_dimensions(packets).groupBy(
        day.alias("day"), F.timestamp_micros(minute).alias("minute_start"), "dimension", "key").agg(
        F.count("*").alias("packets"), F.sum("size_kb").cast("decimal(38,6)").alias("kb"))


def merge_batch(packets: DataFrame, path: str, batch: str) -> None:
    """Add a batch of stored packets to the panes at ``path``, unless it is there already."""
    spark, sums = packets.sparkSession, minute_sums(packets).persist()
    days = [row[0] for row in sums.select("day").distinct().collect()]
    held = spark.createDataFrame([], SCHEMA)
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    if root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        held = spark.read.schema(SCHEMA).parquet(path).where(F.col("day").isin(days))
        done = held.where((F.col("dimension") == MERGED) & (F.col("key") == batch)).select("day").distinct().collect()
        days = sorted(set(days) - {row[0] for row in done})
    if days:
        listed = spark.createDataFrame([(None, MERGED, batch, 0, None, day) for day in days], SCHEMA)
        both = held.unionByName(sums).unionByName(listed).where(F.col("day").isin(days))
        merged = both.groupBy(*PANE).agg(F.sum("packets").alias("packets"), F.sum("kb").cast("decimal(38,6)").alias("kb"))
        replace_partitions(merged, path, ["day"])
    sums.unpersist()


def pane_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).where(F.col("dimension") != MERGED).select(
        "minute_start", "dimension", "key", "packets", units_to_kb("kb").alias("volume_kb"))
