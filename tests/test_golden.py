"""Hand-built cases with known answers: thresholds, ties, zero keys, window
edges, malformed lines and word counts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import budget, detect, text
from trafficlens.operators.keys import key_by
from trafficlens.operators.volume import throughput, windowed_volume

T0 = dt.datetime(2024, 1, 1)
PACKET_SCHEMA = "packet_id BIGINT, source_id BIGINT, ts TIMESTAMP, ip_version STRING, src_ip STRING, dst_ip STRING, protocol STRING, size_kb DECIMAL(18,6)"


def packets(spark, rows):
    data = [
        (i + 1, 1, T0 + dt.timedelta(seconds=t), "ipv4", src, "10.0.9.1", proto, Decimal(str(size)))
        for i, (t, src, proto, size) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PACKET_SCHEMA)


VOLUMES = {".1": 20, ".2": 40, ".3": 40, ".4": 40, ".5": 50, ".6": 50, ".7": 70, ".8": 90, ".9": 0}


@pytest.fixture()
def one_window(spark):
    rows = [(1, "10.0.0" + k, "TCP", v) for k, v in VOLUMES.items()]
    return windowed_volume(key_by(packets(spark, rows), "src_ip"), 10, 10)


def keys(df):
    return [r["key"][len("10.0.0"):] for r in df.orderBy("key").collect()]


@pytest.mark.parametrize(
    "k, expected",
    [(3, [".8", ".7", ".5"]), (2.9, [".8", ".7"]), (20, [".8", ".7", ".5", ".6", ".2", ".3", ".4", ".1"]), (0, [])],
)
def test_top_k_ties_truncation_and_zero_keys(one_window, k, expected):
    got = detect.top_k(one_window, k).orderBy("rank").collect()
    assert [r["key"][len("10.0.0"):] for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("h, expected", [(0.125, [".7", ".8"]), (0.225, [])])
def test_heavy_hitters_strict(one_window, h, expected):
    assert keys(detect.heavy_hitters(one_window, h)) == expected


@pytest.mark.parametrize("x, expected", [(1, [".1", ".8"]), (1.9, [".8"])])
def test_outliers_two_sided_population_deviation(one_window, x, expected):
    assert keys(detect.outliers(one_window, x)) == expected


def test_scores_of_one_window(one_window):
    rows = {r["key"][len("10.0.0"):]: r for r in detect.score_windows(one_window).collect()}
    assert ".9" not in rows
    assert rows[".5"]["mean_kb"] == 50 and rows[".5"]["sd_kb"] == 20
    assert rows[".8"]["share"] == pytest.approx(0.225) and rows[".1"]["z"] == 1.5


def test_bandwidth_share_must_be_a_fraction(one_window):
    with pytest.raises(ValueError):
        detect.heavy_hitters(one_window, 20)


@pytest.mark.parametrize(
    "vols, x, n",
    [([5], 0, 0), ([0.1, 0.1, 0.1], -1, 0), ([1, 3], 1, 0), ([1, 3], 0.99, 2)],
)
def test_deviation_edge_cases(spark, vols, x, n):
    rows = [(1, f"k{i}", "TCP", v) for i, v in enumerate(vols)]
    vol = windowed_volume(key_by(packets(spark, rows), "src_ip"), 10, 10)
    assert detect.outliers(vol, x).count() == n


EDGE_ROWS = [(0, "10.0.0.1", "TCP", 10), (1, "10.0.0.2", "UDP", 20), (2, "10.0.0.2", "TCP", 1),
             (3, "10.0.0.1", "FTP", 5), (3, "10.0.0.3", "HTTP", 0)]


def test_window_edges(spark):
    p = packets(spark, EDGE_ROWS)
    got = {
        (int((r["window_start"] - T0).total_seconds()), r["key"]): r["volume_kb"]
        for r in windowed_volume(key_by(p, "src_ip"), 4, 2).collect()
    }
    assert got == {(-2, "10.0.0.1"): 10, (-2, "10.0.0.2"): 20, (0, "10.0.0.1"): 15, (0, "10.0.0.2"): 21,
                   (2, "10.0.0.1"): 5, (2, "10.0.0.2"): 1}
    proto = {
        (int((r["window_start"] - T0).total_seconds()), r["key"]): r["volume_kb"]
        for r in windowed_volume(key_by(p, "protocol"), 4, 2).collect()
    }
    assert proto == {(-2, "TCP"): 10, (-2, "UDP"): 20, (0, "FTP"): 5, (0, "TCP"): 11, (0, "UDP"): 20,
                     (2, "FTP"): 5, (2, "TCP"): 1}


def test_throughput_and_budget(spark):
    p = packets(spark, EDGE_ROWS)
    tp = sorted((r["kb"], r["mb_per_s"]) for r in throughput(p, 2).collect())
    assert tp == [(6.0, 0.0029296875), (30.0, 0.0146484375)]
    caps = spark.createDataFrame([(1, 30 / 1024)], "source_id BIGINT, cap_mb_s DOUBLE")
    p2 = p.withColumn("ts", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 2) * 2))
    running, _ = budget.running_volume(p2, caps)
    flagged = [r["packet_id"] for r in running.where("flagged").collect()]
    assert flagged == [2]


def test_word_count_keeps_case_and_empty_words(spark):
    lines = spark.createDataFrame([("a b a",), ("A  b",), ("",), (None,)], "value STRING")
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got == {"a": 2, "b": 2, "A": 1, "": 2}
    words = text.tokenize(lines).collect()
    assert sum(1 for _ in words) == 7
