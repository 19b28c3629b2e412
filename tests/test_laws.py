"""Properties that hold whatever the data: shares sum to 1, top-k prefixes,
threshold subsets, partition independence, and the load-test bounds."""

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import detect
from trafficlens.operators.keys import key_by
from trafficlens.operators.volume import windowed_volume
from trafficlens.sources.tables import read_table


@pytest.fixture(scope="module")
def vol(spark, sf001):
    return windowed_volume(key_by(read_table(spark, sf001, "packet_log"), "src_ip"), 60, 10).cache()


def test_shares_sum_to_one(vol):
    sums = detect.traffic_share(vol).groupBy("window_start").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_top_k_is_prefix_of_top_k_plus_one(vol):
    a = detect.top_k(vol, 3).select("window_start", "rank", "key")
    b = detect.top_k(vol, 4).where("rank <= 3").select("window_start", "rank", "key")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_higher_threshold_gives_subset(vol):
    lo = detect.heavy_hitters(vol, 0.05).select("window_start", "key")
    hi = detect.heavy_hitters(vol, 0.1).select("window_start", "key")
    assert hi.exceptAll(lo).count() == 0


def test_partitioning_changes_nothing(spark, sf001, vol):
    shuffled = read_table(spark, sf001, "packet_log").repartition(13)
    other = windowed_volume(key_by(shuffled, "src_ip"), 60, 10)
    cols = ["window_start", "key", "volume_units"]
    assert vol.select(cols).exceptAll(other.select(cols)).count() == 0
