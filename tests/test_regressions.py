"""Jobs on small packet tables made up here, where the right rows are known."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from trafficlens.functions.fields import file_opened_at
from trafficlens.operators import quality
from trafficlens.operators.budget import over_budget
from trafficlens.plans import history, rules

START = dt.datetime(2026, 3, 2, 10, 0, 0)
PACKETS = ("packet_id long, source_id long, ts timestamp, ingested_at timestamp, ip_version string, "
           "src_ip string, dst_ip string, protocol string, size_kb decimal(18,6)")
RULES = ("rule_id long, dimension string, kind string, param double, window_s int, slide_s int, label string, "
         "created_at timestamp, cancelled_at timestamp")


def packets(spark, rows):
    """Rows of (milliseconds after the start, source address, size)."""
    return spark.createDataFrame(
        [(i, 1, START + dt.timedelta(milliseconds=ms), START, "ipv4", ip, "b", "TCP", None) for i, (ms, ip, _) in enumerate(rows)],
        PACKETS).drop("size_kb").join(
        spark.createDataFrame([(i, str(kb)) for i, (*_, kb) in enumerate(rows)], "packet_id long, kb string"), "packet_id"
    ).withColumn("size_kb", F.col("kb").cast("decimal(18,6)")).drop("kb")


def test_packets_stay_flagged_when_the_total_falls_again(spark):
    rows = over_budget(packets(spark, [(0, "a", 600), (500, "a", -200)])).collect()
    assert [(row["packet_id"], row["running_kb"]) for row in rows] == [(0, 600.0)]


def test_opening_time_takes_leading_zeros(spark):
    df = spark.createDataFrame([("x/Packets0000001767225600",), ("x/Packets",), ("x/Packets" + "9" * 30,)], "path string")
    seconds = [row[0] for row in df.select(F.unix_seconds(file_opened_at(F.col("path")))).collect()]
    assert seconds == [1767225600, None, None]


def test_results_of_a_rule_that_became_invalid_go(spark, scratch):
    packets(spark, [(0, "a", 5), (100, "b", 3)]).write.parquet(f"{scratch}/packet_log.parquet")
    rule = lambda i, kind: (i, "src_ip", kind, 1.0, 10, 10, "r", START - dt.timedelta(days=1), None)
    for job in (rules.write_results, rules.standing_rules_batch):
        for second, kept in (("topk", {1, 2}), ("none", {1})):
            table = spark.createDataFrame([rule(1, "topk"), rule(2, second)], RULES)
            table.write.mode("overwrite").parquet(f"{scratch}/traffic_rules.parquet")
            assert {row["rule_id"] for row in job(spark, scratch).collect()} == kept


def test_rules_see_only_packets_of_their_time(spark, scratch):
    """A rule starts and ends within a second that has packets on both sides."""
    packets(spark, [(100, "a", 1), (300, "a", 2), (600, "a", 4), (900, "a", 8), (1500, "a", 16)]).write.parquet(
        f"{scratch}/packet_log.parquet")
    at = lambda ms: START + dt.timedelta(milliseconds=ms)
    spark.createDataFrame([(1, "src_ip", "topk", 1.0, 1, 1, "r", at(200), None), (2, "src_ip", "topk", 1.0, 1, 1, "r", at(600), at(1000))],
                          RULES).write.parquet(f"{scratch}/traffic_rules.parquet")
    rows = rules.standing_rules_batch(spark, scratch).collect()
    assert sorted((row["rule_id"], row["volume_kb"]) for row in rows) == [(1, 14.0), (1, 16.0), (2, 12.0)]


def test_history_partitions_are_utc_in_any_session(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(1,)], "packet_id long").select(
            "packet_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in PACKETS.split(", ")[1:])])
        df = df.withColumn("ts", F.timestamp_seconds(F.lit(1772492400)))  # 2026-03-02 23:00 UTC
        history.partition_history(df, f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert glob.glob(f"{scratch}/out/day=2026-03-02/hour=23/*.parquet")


def test_the_largest_sizes_add_up_within_a_window(spark):
    from trafficlens.operators.keys import key_by
    from trafficlens.operators.volume import window_totals, windowed_volume

    largest = "999999999999.999999"
    df = packets(spark, [(100 * i, "a", largest) for i in range(12)] + [(5, "b", 1)])
    for size, slide in ((10, 10), (10, 2)):
        vol = windowed_volume(key_by(df, "src_ip"), size, slide).where(F.col("window_start") == START)
        assert [str(r["volume_units"]) for r in vol.where("key = 'a'").collect()] == ["11999999999999.999988"]
        assert [(r["active_keys"], str(r["total_units"])) for r in window_totals(vol).collect()] == [(2, "12000000000000.999988")]


def test_only_rows_whose_hash_repeats_are_grouped_whole(spark, monkeypatch):
    row = lambda i, src, dst: (i, 1, START, START, "ipv4", src, dst, None, None)
    # a hash passes over nulls, so the rows of 2 have one hash though they differ
    log = spark.createDataFrame([row(1, "a", "b"), row(2, None, "a"), row(2, "a", None), row(None, "a", "b"), row(1, "a", "b"), row(None, "a", "b"), row(1, "a", "b")], PACKETS)
    found = quality.duplicate_rows(log)
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
    want = {(*row(1, "a", "b"), 3), (*row(None, "a", "b"), 2)}
    assert set(map(tuple, found.collect())) == want
    monkeypatch.setattr(quality, "BROADCAST_HASHES", 0)
    assert set(map(tuple, quality.duplicate_rows(log).collect())) == want
