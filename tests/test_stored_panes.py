"""The stored table of volumes per minute, and landed against logged volume, on rows made up here."""

import datetime as dt
import glob

from trafficlens.operators.reconcile import reconcile
from trafficlens.sources import panes

DAY = dt.datetime(2026, 3, 2)


def batch(spark, rows):
    df = spark.createDataFrame([(DAY + dt.timedelta(seconds=s), ip, "TCP", str(kb)) for s, ip, kb in rows], "ts timestamp, src_ip string, protocol string, kb string")
    return df.withColumn("size_kb", df.kb.cast("decimal(18,6)"))


def volumes(spark, path):
    return {((r["minute_start"] - DAY).total_seconds(), r["key"]): (r["packets"], r["volume_kb"])
            for r in panes.pane_table(spark, path).where("dimension = 'src_ip'").collect()}


def test_a_late_batch_rewrites_only_its_own_day_and_counts_once(spark, scratch):
    path, day = f"{scratch}/panes", 86_400
    panes.merge_batch(batch(spark, [(5, "a", 1), (59.9, "a", 2), (60, "a", 4), (day + 5, "a", 8)]), path, "1")
    files = lambda d: sorted(glob.glob(f"{path}/day=2026-03-0{d}/*"))
    second, third = files(2), files(3)
    late = batch(spark, [(30, "a", -16), (31, "b", 0), (61, None, 5)])
    panes.merge_batch(late, path, "2")
    assert files(3) == third and files(2) != second
    expected = {(0, "a"): (3, -13.0), (0, "b"): (1, 0.0), (60, "a"): (1, 4.0), (day, "a"): (1, 8.0)}
    assert volumes(spark, path) == expected
    panes.merge_batch(late, path, "2")
    assert volumes(spark, path) == expected


def test_a_batch_broken_off_between_days_is_completed(spark, scratch):
    path, day = f"{scratch}/panes", 86_400
    first, both = (5, "a", 1), [(5, "a", 1), (day + 5, "a", 2)]
    panes.merge_batch(batch(spark, [first]), path, "7")  # only this day was reached
    panes.merge_batch(batch(spark, both), path, "7")
    assert volumes(spark, path) == {(0, "a"): (1, 1.0), (day, "a"): (1, 2.0)}


def test_hours_that_one_side_lacks_have_zeros(spark):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    rate = "{} KB(s) of packets passed through in 1.0 seconds, flow rate is: 0.1 MB/s. "
    log = spark.createDataFrame([(1, at(0.5), rate.format(10.5)), (1, at(0.5), rate.format(10.5)), (1, at(0.6), "note"), (2, at(3), rate.format(7))],
                                "source_id bigint, logged_at timestamp, value string")
    files = spark.createDataFrame([(1, 1, at(0.9)), (2, 1, at(0.99)), (3, 1, at(1)), (4, 2, None)], "file_id bigint, source_id bigint, opened_at timestamp")
    parsed = spark.createDataFrame([(1, "20.25", None), (1, None, "bad_size"), (3, "2", None), (4, "9", None)], "file_id bigint, kb string, reject_reason string")
    got = reconcile(log, files, parsed.withColumn("size_kb", parsed.kb.cast("decimal(18,6)"))).collect()
    assert sorted(map(tuple, got)) == [(1, at(0), 2, 21.0, 2, 1, 20.25, 0.75), (1, at(1), 0, 0.0, 1, 0, 2.0, -2.0), (2, at(3), 1, 7.0, 0, 0, 0.0, 7.0)]
