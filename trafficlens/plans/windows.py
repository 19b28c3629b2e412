"""Jobs asking one windowed question of the packet history.

Fixed shapes: one-minute windows sliding every ten seconds for source
addresses, ten-second windows sliding every two seconds for protocols and for
the traffic mix, and hourly tumbling windows for the daily top-talker report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import detect, report
from trafficlens.operators.keys import key_by, stack_dimensions
from trafficlens.operators.volume import throughput as throughput_op
from trafficlens.operators.volume import window_stats as window_stats_op
from trafficlens.operators.volume import window_totals as window_totals_op
from trafficlens.operators.volume import windowed_volume
from trafficlens.plans.sqlparts import scored_cte, volume_cte
from trafficlens.sources.tables import read_table

MINUTE, TEN_S, TWO_S, HOUR = 60, 10, 2, 3600

VOLUME_COLUMNS = ["window_start", "window_end", "key", "volume_kb"]
SHARE_COLUMNS = VOLUME_COLUMNS + ["share"]
Z_COLUMNS = VOLUME_COLUMNS + ["mean_kb", "sd_kb", "z"]
RANK_COLUMNS = ["window_start", "window_end", "rank", "key", "volume_kb"]


def _packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "packet_log")


def _volume(spark: SparkSession, folder: str, dimension: str, size_s: int, slide_s: int, **kw) -> DataFrame:
    return windowed_volume(key_by(_packets(spark, folder), dimension), size_s, slide_s, **kw)


# --- windowed volume -------------------------------------------------------


def windowed_volume_src_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Active source addresses' exact volume per one-minute window sliding by 10 s."""
    return _volume(spark, folder, "src_ip", MINUTE, TEN_S).select(VOLUME_COLUMNS)


WINDOWED_VOLUME_SRC_IP_SQL = f"""
WITH {volume_cte("src_ip", MINUTE, TEN_S)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {MINUTE * 1_000_000}) AS window_end,
       key, v::DOUBLE AS volume_kb
FROM vol WHERE v > 0
"""


def windowed_volume_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Active protocols' exact volume per ten-second window sliding by 2 s."""
    return _volume(spark, folder, "protocol", TEN_S, TWO_S).select(VOLUME_COLUMNS)


WINDOWED_VOLUME_PROTOCOL_SQL = f"""
WITH {volume_cte("protocol", TEN_S, TWO_S)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {TEN_S * 1_000_000}) AS window_end,
       key, v::DOUBLE AS volume_kb
FROM vol WHERE v > 0
"""


def windowed_volume_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol volume per window before the activity filter, with row counts,
    so that zero and negative sums are visible."""
    vol = _volume(spark, folder, "protocol", TEN_S, TWO_S, active_only=False)
    return vol.select(*VOLUME_COLUMNS, "packets", (F.col("volume_units") > 0).alias("active"))


WINDOWED_VOLUME_RAW_SQL = f"""
WITH {volume_cte("protocol", TEN_S, TWO_S)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {TEN_S * 1_000_000}) AS window_end,
       key, v::DOUBLE AS volume_kb, n AS packets, v > 0 AS active
FROM vol
"""


def key_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """``(ts, key, size_kb)`` for the protocol dimension, one row per packet."""
    return key_by(_packets(spark, folder), "protocol")


KEY_BY_DIMENSION_SQL = """
SELECT make_timestamp(epoch_us(ts)) AS ts, protocol AS key, size_kb FROM packet_log
"""


# --- window scalars --------------------------------------------------------


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Active source addresses and their total volume per one-minute window."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return window_totals_op(vol).select("window_start", "window_end", "active_keys", "total_kb")


WINDOW_TOTALS_SQL = f"""
WITH {volume_cte("src_ip", MINUTE, TEN_S)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {MINUTE * 1_000_000}) AS window_end,
       count(*) AS active_keys, sum(v)::DOUBLE AS total_kb
FROM vol WHERE v > 0 GROUP BY ws
"""


def window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of per-address volumes per one-minute window."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return window_stats_op(vol).select(
        "window_start", "window_end", "active_keys", "total_kb", "mean_kb", "sd_kb"
    )


WINDOW_STATS_SQL = f"""
WITH {volume_cte("src_ip", MINUTE, TEN_S)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {MINUTE * 1_000_000}) AS window_end,
       count(*) AS active_keys, sum(v)::DOUBLE AS total_kb,
       sum(v)::DOUBLE / count(*) AS mean_kb, stddev_pop(v::DOUBLE) AS sd_kb
FROM vol WHERE v > 0 GROUP BY ws
"""


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Overall KB and MB/s per one-second interval."""
    return throughput_op(_packets(spark, folder), 1)


THROUGHPUT_SQL = """
SELECT make_timestamp(s) AS interval_start, make_timestamp(s + 1000000) AS interval_end,
       count(*) AS packets, coalesce(sum(size_kb)::DOUBLE, 0) AS kb,
       coalesce(sum(size_kb)::DOUBLE, 0) / 1 / 1024 AS mb_per_s
FROM (SELECT epoch_us(ts) - ((epoch_us(ts) % 1000000) + 1000000) % 1000000 AS s, size_kb
      FROM packet_log)
GROUP BY s
"""


# --- traffic mix and heavy hitters ----------------------------------------


def traffic_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Both dimensions' traffic shares per ten-second window sliding by 2 s."""
    stacked = stack_dimensions(_packets(spark, folder))
    vol = windowed_volume(stacked, TEN_S, TWO_S, ["dimension"])
    return detect.traffic_share(vol, ["dimension"]).select(
        "window_start", "window_end", "dimension", "key", "volume_kb", "share"
    )


TRAFFIC_MONITOR_SQL = f"""
WITH {volume_cte("src_ip", TEN_S, TWO_S, "vol_ip")},
{volume_cte("protocol", TEN_S, TWO_S, "vol_pro")},
vol AS (SELECT 'src_ip' AS dimension, * FROM vol_ip UNION ALL SELECT 'protocol', * FROM vol_pro),
{scored_cte(TEN_S, extra="dimension")}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, dimension, key,
       volume_kb, share
FROM scored
"""


def traffic_share_src_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Each active source address's share per ten-second window sliding by 2 s."""
    vol = _volume(spark, folder, "src_ip", TEN_S, TWO_S)
    return detect.traffic_share(vol).select(SHARE_COLUMNS)


def _share_sql(key: str, size_s: int, slide_s: int, where: str = "TRUE") -> str:
    return f"""
WITH {volume_cte(key, size_s, slide_s)},
{scored_cte(size_s)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, key, volume_kb, share
FROM scored WHERE {where}
"""


TRAFFIC_SHARE_SRC_IP_SQL = _share_sql("src_ip", TEN_S, TWO_S)


def traffic_share_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Each active protocol's share per ten-second window sliding by 2 s."""
    vol = _volume(spark, folder, "protocol", TEN_S, TWO_S)
    return detect.traffic_share(vol).select(SHARE_COLUMNS)


TRAFFIC_SHARE_PROTOCOL_SQL = _share_sql("protocol", TEN_S, TWO_S)


def heavy_hitters_src_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses above 5% of a one-minute window's traffic."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return detect.heavy_hitters(vol, 0.05).select(SHARE_COLUMNS)


HEAVY_HITTERS_SRC_IP_SQL = _share_sql("src_ip", MINUTE, TEN_S, "share > 0.05")


def heavy_hitters_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Protocols above 20% of a ten-second window's traffic."""
    vol = _volume(spark, folder, "protocol", TEN_S, TWO_S)
    return detect.heavy_hitters(vol, 0.2).select(SHARE_COLUMNS)


HEAVY_HITTERS_PROTOCOL_SQL = _share_sql("protocol", TEN_S, TWO_S, "share > 0.2")


# --- deviation ------------------------------------------------------------


def _z_sql(key: str, size_s: int, slide_s: int, where: str = "TRUE") -> str:
    return f"""
WITH {volume_cte(key, size_s, slide_s)},
{scored_cte(size_s)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, key, volume_kb,
       mean_kb, sd_kb, z
FROM scored WHERE {where}
"""


def deviation_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every active source address scored by its distance from the window mean."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return detect.deviation_score(vol).select(Z_COLUMNS)


DEVIATION_SCORE_SQL = _z_sql("src_ip", MINUTE, TEN_S)


def outliers_src_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses more than two deviations from the one-minute window mean."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return detect.outliers(vol, 2.0).select(Z_COLUMNS)


OUTLIERS_SRC_IP_SQL = _z_sql("src_ip", MINUTE, TEN_S, "z > 2")


def outliers_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Protocols more than 1.5 deviations from the ten-second window mean."""
    vol = _volume(spark, folder, "protocol", TEN_S, TWO_S)
    return detect.outliers(vol, 1.5).select(Z_COLUMNS)


OUTLIERS_PROTOCOL_SQL = _z_sql("protocol", TEN_S, TWO_S, "z > 1.5")


# --- top-k ----------------------------------------------------------------


def _rank_sql(key: str, size_s: int, slide_s: int, k: int) -> str:
    return f"""
WITH {volume_cte(key, size_s, slide_s)},
{scored_cte(size_s)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       rank::INTEGER AS rank, key, volume_kb
FROM scored WHERE rank <= {k}
"""


def top_talkers_src_ip(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest source addresses per one-minute window sliding by 10 s."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return detect.top_k(vol, 3).select(RANK_COLUMNS)


TOP_TALKERS_SRC_IP_SQL = _rank_sql("src_ip", MINUTE, TEN_S, 3)


def top_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest protocols per ten-second window sliding by 2 s."""
    vol = _volume(spark, folder, "protocol", TEN_S, TWO_S)
    return detect.top_k(vol, 3).select(RANK_COLUMNS)


TOP_PROTOCOLS_SQL = _rank_sql("protocol", TEN_S, TWO_S, 3)


def hourly_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest source addresses per UTC hour."""
    vol = _volume(spark, folder, "src_ip", HOUR, HOUR)
    return detect.top_k(vol, 10).select(RANK_COLUMNS)


HOURLY_TOP_TALKERS_SQL = _rank_sql("src_ip", HOUR, HOUR, 10)


def result_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Largest, smallest and mean volume of each window's top-3 source addresses."""
    vol = _volume(spark, folder, "src_ip", MINUTE, TEN_S)
    return report.result_summary(detect.top_k(vol, 3))


RESULT_SUMMARY_SQL = f"""
WITH {volume_cte("src_ip", MINUTE, TEN_S)},
{scored_cte(MINUTE)},
top AS (SELECT * FROM scored WHERE rank <= 3)
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS n_keys, max(v)::DOUBLE AS max_kb, arg_min(key, (-v, key)) AS max_key,
       min(v)::DOUBLE AS min_kb, arg_min(key, (v, key)) AS min_key, avg(v)::DOUBLE AS avg_kb
FROM top GROUP BY ws, we
"""
