"""Sums per window over streams, in Spark's own state.

Spark keeps the open windows, writes each one once the watermark has passed its end, and
then frees it.  A finite input leaves its last windows open; :func:`windows_so_far` reads them
from the state, where they stay for the stream to go on with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.text import tokenize
from trafficlens.streaming.marks import triggered


def volume_windows(packets: DataFrame, size_s: int = 10, slide_s: int = 2, delay_s: int = 60) -> DataFrame:
    """Volume per source address over packets timed by the second their file was opened.

    A packet counts in a window only if the window ends less than ``delay_s`` before the
    latest second seen in files that arrived earlier.  Each packet carries that second
    (``seen_until``), so how files are cut into batches doesn't matter; Spark's watermark,
    which moves between batches, is never ahead of it and only frees the state.
    """
    timed = packets.where("opened_at is not null and src_ip is not null").withWatermark("opened_at", f"{delay_s} seconds")
    placed = timed.select(F.window("opened_at", f"{size_s} seconds", f"{slide_s} seconds").alias("window"),
                          F.col("src_ip").alias("key"), "size_kb", "seen_until")
    on_time = F.col("seen_until").isNull() | (F.col("window.end") > F.col("seen_until") - F.expr(f"INTERVAL {delay_s} SECONDS"))
    return placed.where(on_time).groupBy("window", "key").agg(F.sum("size_kb").alias("sum"))


def second_windows(packets: DataFrame) -> DataFrame:
    """Packets and volume of each second of arrival."""
    timed = packets.withWatermark("arrived_at", "0 seconds")
    return timed.groupBy(F.window("arrived_at", "1 second").alias("window")).agg(F.sum("size_kb").alias("sum"), F.count("*").alias("count"))


def word_windows(log: DataFrame) -> DataFrame:
    """Occurrences of each word of the sender log in each second of ``logged_at``."""
    words = tokenize(log.withWatermark("logged_at", "0 seconds"), keep=("logged_at",))
    return words.groupBy(F.window("logged_at", "1 second").alias("window"), "word").agg(F.count("*").alias("count"))


def run_windows(windows: DataFrame, root: str, available_now: bool = True):
    """Write each closed window once to ``root/closed``, resuming from ``root/checkpoint``."""
    writer = windows.writeStream.format("parquet").option("path", f"{root}/closed").option("checkpointLocation", f"{root}/checkpoint")
    return triggered(writer, available_now).start()


def windows_so_far(spark: SparkSession, windows: DataFrame, root: str) -> DataFrame:
    """The closed windows, and those that the stopped stream still holds open as they stand."""
    closed = spark.read.schema(windows.schema).parquet(f"{root}/closed")
    state = spark.read.format("statestore").load(f"{root}/checkpoint")
    return closed.unionByName(state.select("key.*", "value.*").select(closed.columns))
