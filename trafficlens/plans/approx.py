"""Large-volume summaries with bounded error.

Top talkers and heavy hitters are computed exactly: per-window sums are
combined on the map side and each window is trimmed to k rows before its
shuffle, so the exact answer costs about what a sketch would and its error is
zero, inside any stated bound.  Distinct counts use HyperLogLog++
(``approx_count_distinct``) and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``; both merge partial summaries across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros
from trafficlens.operators import detect
from trafficlens.operators.keys import key_by
from trafficlens.operators.volume import windowed_volume
from trafficlens.plans.sqlparts import scored_cte, volume_cte
from trafficlens.sources.tables import read_table

TEN_MINUTES, HOUR = 600, 3600
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest source addresses per ten-minute window."""
    vol = windowed_volume(key_by(read_table(spark, folder, "packet_log"), "src_ip"), TEN_MINUTES, TEN_MINUTES)
    return detect.top_k(vol, 10).select("window_start", "window_end", "rank", "key", "volume_kb")


APPROX_TOP_TALKERS_SQL = f"""
WITH {volume_cte("src_ip", TEN_MINUTES, TEN_MINUTES)},
{scored_cte(TEN_MINUTES)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       rank::INTEGER AS rank, key, volume_kb
FROM scored WHERE rank <= 10
"""


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses above 1% of an hour's traffic."""
    vol = windowed_volume(key_by(read_table(spark, folder, "packet_log"), "src_ip"), HOUR, HOUR)
    return detect.heavy_hitters(vol, 0.01).select("window_start", "window_end", "key", "share")


APPROX_HEAVY_HITTERS_SQL = f"""
WITH {volume_cte("src_ip", HOUR, HOUR)},
{scored_cte(HOUR)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, key, share
FROM scored WHERE share > 0.01
"""


def approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct source and destination addresses per ten-minute window."""
    packets = read_table(spark, folder, "packet_log")
    start = floor_micros(micros("ts"), TEN_MINUTES * MICROS)
    return (
        packets.groupBy(start.alias("ws"))
        .agg(
            F.approx_count_distinct("src_ip", DISTINCT_RSD).alias("distinct_src"),
            F.approx_count_distinct("dst_ip", DISTINCT_RSD).alias("distinct_dst"),
        )
        .select(
            F.timestamp_micros("ws").alias("window_start"),
            F.timestamp_micros(F.col("ws") + F.lit(TEN_MINUTES * MICROS)).alias("window_end"),
            F.col("distinct_src").cast("bigint").alias("distinct_src"),
            F.col("distinct_dst").cast("bigint").alias("distinct_dst"),
        )
    )


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of packet size per protocol."""
    packets = read_table(spark, folder, "packet_log").where(
        F.col("protocol").isNotNull() & F.col("size_kb").isNotNull()
    )
    q = F.percentile_approx("size_kb", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return packets.groupBy("protocol").agg(F.count("*").alias("packets"), q.alias("q")).select(
        "protocol",
        "packets",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
