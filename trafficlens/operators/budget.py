"""Sender rates against their bandwidth caps, per second."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros
from trafficlens.operators.volume import size_units, units_to_kb
from trafficlens.schema import DEFAULT_BANDWIDTH_MB_S, KB_PER_MB

BUDGET_ORDER = ["ts", "packet_id", "src_ip", "dst_ip", "protocol", "ip_version", "size_kb"]


def source_caps(sources: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(source_id, cap_mb_s)``: the bandwidth of each sender's profile as
    stored, or the default 0.5 MB/s when the profile or its bandwidth is
    missing."""
    bw = profiles.select("profile_id", "bandwidth_mb_s")
    return sources.select("source_id", "profile_id").join(bw, "profile_id", "left").select(
        "source_id", F.coalesce("bandwidth_mb_s", F.lit(DEFAULT_BANDWIDTH_MB_S)).alias("cap_mb_s")
    )


def with_caps(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Attach ``cap_mb_s``; senders missing from ``caps`` get the default."""
    return rows.join(caps, "source_id", "left").withColumn(
        "cap_mb_s", F.coalesce("cap_mb_s", F.lit(DEFAULT_BANDWIDTH_MB_S))
    )


def _second(ts: str = "ts"):
    return F.timestamp_micros(floor_micros(micros(ts), MICROS))


def throughput_by_source(packets: DataFrame, caps: DataFrame) -> DataFrame:
    """Per sender and second: rows, exact KB, MB/s and whether the cap was reached."""
    per_second = packets.groupBy("source_id", _second().alias("second_start")).agg(
        F.count("*").alias("packets"), F.sum(size_units("size_kb")).alias("units")
    )
    kb = F.coalesce(units_to_kb("units"), F.lit(0.0))
    return with_caps(per_second, caps).select(
        "source_id",
        "second_start",
        "packets",
        kb.alias("kb"),
        (kb / F.lit(float(KB_PER_MB))).alias("mb_per_s"),
        "cap_mb_s",
        (kb >= F.col("cap_mb_s") * F.lit(float(KB_PER_MB))).alias("over_cap"),
    )


def running_volume(packets: DataFrame, budgets: DataFrame | None = None) -> DataFrame:
    """Running exact KB per sender and second, in a fixed row order.

    Rows without a size are left out.  No running total exceeds the sum of the
    positive sizes, so the running sum (a sort per sender and second) is taken
    only where that sum reaches the budget; sums come from a cheap partial
    aggregate.  ``budgets`` is ``(source_id, budget_kb)``; without it
    every sender has the default 512 KB.
    """
    sized = packets.where(F.col("size_kb").isNotNull()).withColumn("second_start", _second()).withColumn(
        "units", size_units("size_kb")
    )
    if budgets is None:
        sized = sized.withColumn("budget_kb", F.lit(DEFAULT_BANDWIDTH_MB_S * KB_PER_MB))
    else:
        sized = with_caps(sized, budgets.select("source_id", "cap_mb_s")).withColumn(
            "budget_kb", F.col("cap_mb_s") * F.lit(float(KB_PER_MB))
        )
    key = ["source_id", "second_start"]
    totals = sized.groupBy(*key).agg(
        F.sum("units").alias("total_units"),
        F.sum(F.greatest("units", F.lit(0))).alias("positive_units"),
        F.count("*").alias("packets"),
        F.first("budget_kb").alias("budget_kb"),
    )
    reaching = totals.where(units_to_kb("positive_units") >= F.col("budget_kb")).select(*key)
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in BUDGET_ORDER]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = (
        sized.join(reaching, key, "left_semi")
        .withColumn("running_units", F.sum("units").over(w))
        .withColumn("running_kb", units_to_kb("running_units"))
        .withColumn("flagged", F.col("running_kb") >= F.col("budget_kb"))
    )
    return running, totals


def over_budget(packets: DataFrame) -> DataFrame:
    """Packets sent once their sender's running total in a second reached 512 KB."""
    running, _ = running_volume(packets)
    return running.where("flagged").select(
        F.col("second_start").alias("interval_start"), "ts", "source_id", "packet_id", "size_kb", "running_kb"
    )


def budget_audit(packets: DataFrame, caps: DataFrame) -> DataFrame:
    """Per sender and second with a flagged packet: budget, totals and the
    flagged packets' count, volume and first time."""
    running, totals = running_volume(packets, caps)
    flagged = running.where("flagged").groupBy("source_id", "second_start").agg(
        F.count("*").alias("flagged"),
        F.sum("units").alias("flagged_units"),
        F.min("ts").alias("first_flagged_ts"),
    )
    return flagged.join(totals, ["source_id", "second_start"]).select(
        "source_id",
        "second_start",
        "budget_kb",
        "packets",
        units_to_kb("total_units").alias("total_kb"),
        "flagged",
        units_to_kb("flagged_units").alias("flagged_kb"),
        "first_flagged_ts",
    )
