"""Jobs over the packet history: sender rates and budgets, late and repeated
rows, sender activity, and the time-partitioned copy of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators import budget, quality
from trafficlens.schema import PACKET_LOG_SCHEMA
from trafficlens.session import store_path
from trafficlens.sources.tables import read_table


def _caps(spark: SparkSession, folder: str) -> DataFrame:
    return budget.source_caps(read_table(spark, folder, "traffic_sources"), read_table(spark, folder, "traffic_profiles"))


def throughput_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and second: volume and rate against the sender's cap."""
    return budget.throughput_by_source(read_table(spark, folder, "packet_log"), _caps(spark, folder))


CAPS_CTE = """caps AS (
  SELECT s.source_id, coalesce(p.bandwidth_mb_s, 0.5) AS cap_mb_s
  FROM traffic_sources s LEFT JOIN traffic_profiles p ON p.profile_id = s.profile_id)"""

THROUGHPUT_REPORT_SQL = f"""
WITH {CAPS_CTE},
per AS (
  SELECT source_id, epoch_us(ts) - ((epoch_us(ts) % 1000000) + 1000000) % 1000000 AS s,
         count(*) AS packets, coalesce(sum(size_kb)::DOUBLE, 0) AS kb
  FROM packet_log GROUP BY ALL)
SELECT per.source_id, make_timestamp(s) AS second_start, packets, kb, kb / 1024 AS mb_per_s,
       coalesce(caps.cap_mb_s, 0.5) AS cap_mb_s, kb >= 1024 * coalesce(caps.cap_mb_s, 0.5) AS over_cap
FROM per LEFT JOIN caps ON caps.source_id = per.source_id
"""


def over_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Packets sent after their sender's running second total reached 512 KB."""
    return budget.over_budget(read_table(spark, folder, "packet_log"))


RUNNING_CTE = """running AS (
  SELECT *, epoch_us(ts) - ((epoch_us(ts) % 1000000) + 1000000) % 1000000 AS s,
         sum(size_kb) OVER (PARTITION BY source_id, epoch_us(ts) - ((epoch_us(ts) % 1000000) + 1000000) % 1000000
                            ORDER BY ts NULLS FIRST, packet_id NULLS FIRST, src_ip NULLS FIRST,
                                     dst_ip NULLS FIRST, protocol NULLS FIRST, ip_version NULLS FIRST,
                                     size_kb NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM sized)"""

OVER_BUDGET_SQL = f"""
WITH sized AS (SELECT * FROM packet_log WHERE size_kb IS NOT NULL),
{RUNNING_CTE}
SELECT make_timestamp(s) AS interval_start, make_timestamp(epoch_us(ts)) AS ts, source_id, packet_id,
       size_kb, run::DOUBLE AS running_kb
FROM running WHERE run >= 512
"""


def bandwidth_budget_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and second: packets sent after the running volume reached the
    sender's own budget."""
    return budget.budget_audit(read_table(spark, folder, "packet_log"), _caps(spark, folder))


BANDWIDTH_BUDGET_AUDIT_SQL = f"""
WITH {CAPS_CTE},
sized AS (
  SELECT l.*, 1024 * coalesce(c.cap_mb_s, 0.5) AS budget_kb
  FROM packet_log l LEFT JOIN caps c ON c.source_id = l.source_id WHERE l.size_kb IS NOT NULL),
{RUNNING_CTE}
SELECT source_id, make_timestamp(s) AS second_start, any_value(budget_kb) AS budget_kb,
       count(*) AS packets, sum(size_kb)::DOUBLE AS total_kb,
       count(*) FILTER (WHERE run >= budget_kb) AS flagged,
       sum(size_kb) FILTER (WHERE run >= budget_kb)::DOUBLE AS flagged_kb,
       make_timestamp(min(epoch_us(ts)) FILTER (WHERE run >= budget_kb)) AS first_flagged_ts
FROM running GROUP BY source_id, s
HAVING count(*) FILTER (WHERE run >= budget_kb) > 0
"""


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and hour: rows stored more than a minute after they were seen."""
    return quality.late_arrivals(read_table(spark, folder, "packet_log"), 60.0)


LATE_ARRIVALS_REPORT_SQL = """
SELECT source_id, make_timestamp(h) AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE d > 60) AS late_rows,
       count(*) FILTER (WHERE d > 60) / count(*) AS late_share, max(d) AS max_delay_s
FROM (SELECT source_id, epoch_us(ts) - ((epoch_us(ts) % 3600000000) + 3600000000) % 3600000000 AS h,
             (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS d FROM packet_log)
GROUP BY ALL
"""


def duplicate_packet_report(spark: SparkSession, folder: str) -> DataFrame:
    """History rows stored more than once, with their number of copies."""
    return quality.duplicate_rows(read_table(spark, folder, "packet_log"))


DUPLICATE_PACKET_REPORT_SQL = """
SELECT packet_id, source_id, make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at, ip_version, src_ip, dst_ip, protocol,
       size_kb, count(*) AS copies
FROM packet_log GROUP BY ALL HAVING count(*) > 1
"""


def source_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed sender: traffic produced, when, and from how many addresses."""
    return quality.source_activity(read_table(spark, folder, "traffic_sources"), read_table(spark, folder, "packet_log"))


SOURCE_ACTIVITY_SQL = """
WITH agg AS (
  SELECT source_id, count(*) AS packets, sum(size_kb)::DOUBLE AS volume_kb,
         min(epoch_us(ts)) AS first_us, max(epoch_us(ts)) AS last_us,
         count(DISTINCT src_ip) AS distinct_src_ips,
         count(DISTINCT epoch_us(ts) - ((epoch_us(ts) % 1000000) + 1000000) % 1000000) AS active_seconds
  FROM packet_log GROUP BY source_id)
SELECT s.source_id, s.host, coalesce(a.packets, 0) AS packets, coalesce(a.volume_kb, 0) AS volume_kb,
       make_timestamp(a.first_us) AS first_ts, make_timestamp(a.last_us) AS last_ts,
       coalesce(a.distinct_src_ips, 0) AS distinct_src_ips, coalesce(a.active_seconds, 0) AS active_seconds
FROM traffic_sources s LEFT JOIN agg a ON a.source_id = s.source_id
"""

HISTORY_COLUMNS = [f.name for f in PACKET_LOG_SCHEMA.fields]


def partition_history(packets: DataFrame, path: str) -> None:
    """Write every row into a table partitioned by UTC day and hour of ts,
    replacing the table, whatever the session's time zone is.  Rows are clustered
    by partition first, and large partitions are split over several tasks."""
    hours = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    hour = F.pmod(hours, F.lit(24)).cast("int")
    (
        packets.withColumn("day", day)
        .withColumn("hour", hour)
        .hint("rebalance", "day", "hour")
        .write.mode("overwrite")
        .partitionBy("day", "hour")
        .parquet(path)
    )


def partition_packet_history(spark: SparkSession, folder: str) -> DataFrame:
    """Packet history rewritten partitioned by day and hour, and read back."""
    path = store_path(spark, "packet_history", folder)
    partition_history(read_table(spark, folder, "packet_log"), path)
    schema = T.StructType(
        [*PACKET_LOG_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("hour", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS, "day", "hour")


PARTITION_PACKET_HISTORY_SQL = """
SELECT packet_id, source_id, make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at, ip_version, src_ip, dst_ip, protocol,
       size_kb, make_timestamp(epoch_us(ts))::DATE AS day, hour(make_timestamp(epoch_us(ts)))::INTEGER AS hour
FROM packet_log
"""
