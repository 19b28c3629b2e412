"""Standing rules answered period by period, on small tables made up here."""

import datetime as dt
import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_regressions import RULES, START, packets
from trafficlens.operators import report
from trafficlens.plans import rules as plans


def rule_rows(spark, *rows):
    """Rules of (kind, parameter, window, slide) for source addresses, numbered from 1."""
    return spark.createDataFrame(
        [(i, "src_ip", kind, float(param), window, slide, "r", START, None) for i, (kind, param, window, slide) in enumerate(rows, 1)], RULES)


def found(df, start=START):
    rows = df.where(F.col("window_start") == start).collect()
    return sorted((row["rule_id"], row["key"], row["volume_kb"], row["score"]) for row in rows)


def test_the_newest_answer_is_kept_whole(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "c", 2), (2, "a", 1)], "rule_id int, key string, window_end int").repartition(3)
    assert sorted(tuple(row) for row in report.latest_snapshot(rows).collect()) == [(1, "b", 2), (1, "c", 2), (2, "a", 1)]


def test_only_the_newest_answers_become_messages(spark, scratch, monkeypatch):
    packets(spark, [(0, "a", 5), (60_000, "b", 3)]).write.parquet(f"{scratch}/packet_log.parquet")
    rule_rows(spark, ("topk", 1, 10, 1)).write.parquet(f"{scratch}/traffic_rules.parquet")
    packed, package = [], report.package
    monkeypatch.setattr(report, "package", lambda rows, *args: packed.append(rows.count()) or package(rows, *args))
    feeds = {row["feed"]: row["names"] for row in plans.dashboard_feed(spark, scratch).collect()}
    assert feeds == {"1": ["b"], "default_ip": ["b"], "default_pro": ["TCP"]}
    assert packed == [1, 2]


def after_answering(df):
    """The part of the plan that works on answers."""
    return df._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")[0]


def history(spark, folder):
    packets(spark, [(0, "b", 5), (1000, "a", 5), (12_000, "a", 1), (700_000, "a", 2), (1_900_000, "c", 3)]).write.parquet(f"{folder}/packet_log.parquet")
    rule_rows(spark, ("topk", 2, 10, 5), ("bandh", 0.1, 600, 60), ("topk", 0, 10, 10)).write.parquet(f"{folder}/traffic_rules.parquet")
    return plans.evaluate_rules(spark, folder).collect()


def test_activity_is_counted_without_shuffling_answers(spark, scratch):
    rows = history(spark, scratch)
    activity = plans.rule_activity_summary(spark, scratch)
    assert "window_start" not in "".join(line for line in after_answering(activity).splitlines() if "hashpartitioning" in line)
    assert "Expand" not in after_answering(activity) and after_answering(activity).count("HashAggregate") == 2
    for row in activity.collect():
        own = [r for r in rows if r["rule_id"] == row["rule_id"]]
        assert (row["windows"], row["result_rows"]) == (len({r["window_start"] for r in own}), len(own))
        assert row["first_window_end"] == min((r["window_end"] for r in own), default=None)
        assert row["last_window_end"] == max((r["window_end"] for r in own), default=None)
        assert row["max_volume_kb"] == max((r["volume_kb"] for r in own), default=None)


def test_messages_are_made_without_shuffling_answers(spark, scratch):
    rows = history(spark, scratch)
    messages = plans.result_payload(spark, scratch)
    assert "Exchange hashpartitioning" not in after_answering(messages)
    expected = {}
    for r in sorted(rows, key=lambda r: (r["score"] if r["rule_id"] == 1 else 0, r["key"])):
        expected.setdefault((r["rule_id"], r["window_start"]), []).append((r["key"], r["volume_kb"]))
    found = messages.collect()
    assert {(m["rule_id"], m["window_start"]): list(zip(m["names"], m["nums"])) for m in found} == expected and len(found) == len(expected)
    for m in found:
        data = [{"name": name, "num": num} for name, num in zip(m["names"], m["nums"])]
        assert json.loads(m["payload"]) == {"type": m["type"], "data": data}


def test_published_answers_are_compressed_well(spark, scratch):
    history(spark, scratch)
    files = plans.write_results(spark, scratch).inputFiles()
    written = [pq.ParquetFile(file.removeprefix("file://")).metadata for file in files]
    found = {data.row_group(i).column(0).compression for data in written for i in range(data.num_row_groups)}
    assert found == {"ZSTD"}
