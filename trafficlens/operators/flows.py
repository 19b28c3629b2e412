"""Who talked to whom, and whom a suspect may have reached."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros

FLOW = ["src_ip", "dst_ip", "protocol"]


def flow_records(packets: DataFrame, gap_s: int = 60) -> DataFrame:
    """Packets of the same source, destination and protocol, as flows that end with a pause
    of more than ``gap_s``.

    Packets within the same ``gap_s`` of the clock are never further apart than that, so
    they are summed first, on the map side; only these sums are put in order.  Null sizes
    count as packets without volume; packets without an address or protocol are left out.
    """
    if gap_s < 1:
        raise ValueError(f"a gap of {gap_s} s; it must be at least 1")
    whole = packets.where(" and ".join(f"{name} is not null" for name in FLOW))
    parts = whole.groupBy(*FLOW, floor_micros(micros("ts"), gap_s * MICROS).alias("part")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"), F.sum("size_kb").alias("kb"))
    order = Window.partitionBy(*FLOW).orderBy("part")
    pause = micros("first") - micros(F.lag("last").over(order))
    begins = F.when(pause <= gap_s * MICROS, 0).otherwise(1)
    return parts.withColumn("begins", begins).withColumn("flow", F.sum("begins").over(order)).groupBy(*FLOW, "flow").agg(
        F.min("first").alias("flow_start"), F.max("last").alias("flow_end"), F.sum("n").alias("packets"),
        F.coalesce(F.sum("kb").cast("double"), F.lit(0.0)).alias("volume_kb")).drop("flow")


def busiest_source(packets: DataFrame) -> str | None:
    """The source address with the most packets that have both addresses; ties go to the smaller one."""
    counts = packets.where("src_ip is not null and dst_ip is not null").groupBy("src_ip").count()
    top = counts.orderBy(F.desc("count"), "src_ip").first()
    return top and top["src_ip"]


def exposure(packets: DataFrame, suspect: str, settle: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every address that ``suspect`` may have reached, when first, and from where.

    A packet exposes its destination if its source is the suspect or was itself exposed at
    a strictly earlier time.  Each round passes on the earliest times that the last round
    found or improved, so there are as many rounds as the quickest chain to any address has
    steps.  Packets that reach an address no earlier than it is known to be exposed are
    dropped for good, which soon leaves few.  ``settle`` stores a table under a name and
    reads it back, so that no round depends on the work of earlier ones.
    """
    sent = packets.where("src_ip is not null and dst_ip is not null").select("src_ip", "dst_ip", micros("ts").alias("t")).where(
        F.col("dst_ip") != suspect)
    fresh = settle(sent.where(F.col("src_ip") == suspect).groupBy("dst_ip").agg(F.min("t").alias("at")), "exposed")
    known, left = fresh, sent.where(F.col("src_ip") != suspect)
    while not fresh.isEmpty():
        earlier = F.col("at").isNull() | (F.col("t") < F.col("at"))
        left = settle(left.join(known, "dst_ip", "left").where(earlier).select("src_ip", "dst_ip", "t").distinct(), "packets-left")
        sources = fresh.select(F.col("dst_ip").alias("src_ip"), F.col("at").alias("since"))
        reached = left.join(sources, "src_ip").where("t > since").groupBy("dst_ip").agg(F.min("t").alias("at"))
        fresh = settle(reached, "exposed")  # earlier than known, since only such packets are left
        known = settle(known.unionByName(fresh).groupBy("dst_ip").agg(F.min("at").alias("at")), "known")
    first = sent.join(known.withColumnRenamed("at", "t"), ["dst_ip", "t"])
    since = known.select(F.col("dst_ip").alias("src_ip"), "at")
    able = first.join(since, "src_ip", "left").where((F.col("src_ip") == suspect) | (F.col("at") < F.col("t")))
    return able.groupBy(F.col("dst_ip").alias("address"), F.timestamp_micros("t").alias("exposed_at")).agg(
        F.min("src_ip").alias("from_address"))
