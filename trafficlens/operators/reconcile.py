"""What senders say they sent against what landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.timefn import floor_ts
from trafficlens.operators.text import parse_rate_log

HOUR = 3600
SENDER_HOUR = ["source_id", "hour_start"]


def reconcile(log: DataFrame, files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per sender and hour: logged and landed volume, and what is missing.

    ``files`` are first deliveries with ``opened_at``, which says to which hour a file
    belongs (those without it are left out); ``parsed`` holds their lines.  Both sides are
    summed by themselves and put together by adding, so an hour that only one of them
    knows has zeros for the other.
    """
    rates = parse_rate_log(log).where("is_rate").groupBy("source_id", floor_ts("logged_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("log_lines"), F.sum("kb").alias("logged_kb"))
    ok = F.col("reject_reason").isNull()
    lines = parsed.groupBy("file_id").agg(F.count_if(~ok).alias("rejected"), F.sum(F.when(ok, F.col("size_kb"))).alias("kb"))
    landed = files.where("opened_at is not null").join(lines, "file_id", "left").groupBy(
        "source_id", floor_ts("opened_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("files"), F.sum("rejected").alias("rejected_lines"), F.sum("kb").cast("double").alias("landed_kb"))
    both = rates.unionByName(landed, allowMissingColumns=True).groupBy(*SENDER_HOUR).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("log_lines", "logged_kb", "files", "rejected_lines", "landed_kb")])
    return both.withColumn("missing_kb", F.round(F.col("logged_kb") - F.col("landed_kb"), 6))
