"""Data-quality reports over the packet history and the senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros, seconds_between
from trafficlens.operators.volume import size_units, units_to_kb
from trafficlens.session import settle

PACKET_LOG_COLUMNS = [
    "packet_id", "source_id", "ts", "ingested_at", "ip_version", "src_ip", "dst_ip", "protocol", "size_kb",
]
BROADCAST_HASHES = 4_000_000  # of eight bytes each


def late_arrivals(packets: DataFrame, delay_s: float = 60.0) -> DataFrame:
    """Per sender and UTC hour: rows, rows stored more than ``delay_s`` after
    they were seen, their share, and the largest storage delay."""
    delay = seconds_between(F.col("ingested_at"), F.col("ts"))
    hour = F.timestamp_micros(floor_micros(micros("ts"), 3600 * MICROS))
    return (
        packets.groupBy("source_id", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(delay > F.lit(float(delay_s)), 1)).alias("late_rows"),
            F.max(delay).alias("max_delay_s"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .select("source_id", "hour_start", "rows", "late_rows", "late_share", "max_delay_s")
    )


def duplicate_rows(packets: DataFrame) -> DataFrame:
    """Rows stored more than once (all columns equal, nulls equal), with their count.

    Most rows occur once, so whole rows are grouped only where their hash repeats; tasks
    hold no more than hashes of the others.  Where very many hashes repeat, all rows are grouped.
    """
    row_hash = F.xxhash64(*PACKET_LOG_COLUMNS).alias("row_hash")
    repeated = settle(packets.groupBy(row_hash).agg(F.count("*").alias("n")).where("n > 1").select("row_hash"), "repeated-rows")
    if repeated.count() <= BROADCAST_HASHES:
        packets = packets.select("*", row_hash).join(F.broadcast(repeated), "row_hash", "left_semi")
    return (
        packets.groupBy(*PACKET_LOG_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def source_activity(sources: DataFrame, packets: DataFrame) -> DataFrame:
    """Per listed sender: rows, volume, first and last time, distinct source
    addresses and active seconds; senders without rows get zeros."""
    second = floor_micros(micros("ts"), MICROS)
    agg = packets.groupBy("source_id").agg(
        F.count("*").alias("packets"),
        F.sum(size_units("size_kb")).alias("units"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct("src_ip").alias("distinct_src_ips"),
        F.countDistinct(second).alias("active_seconds"),
    )
    return sources.select("source_id", "host").join(agg, "source_id", "left").select(
        "source_id",
        "host",
        F.coalesce("packets", F.lit(0)).cast("bigint").alias("packets"),
        F.coalesce(units_to_kb("units"), F.lit(0.0)).alias("volume_kb"),
        "first_ts",
        "last_ts",
        F.coalesce("distinct_src_ips", F.lit(0)).cast("bigint").alias("distinct_src_ips"),
        F.coalesce("active_seconds", F.lit(0)).cast("bigint").alias("active_seconds"),
    )
