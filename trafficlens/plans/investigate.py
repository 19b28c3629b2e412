"""What a user asks after an alert: how long it lasted, who talked to whom, and who else
may be affected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import flows, incidents
from trafficlens.operators import rules as R
from trafficlens.operators.periods import SPELLS
from trafficlens.plans.rules import EVALUATE_RULES_SQL, VALIDATED_RULES_CTE
from trafficlens.session import settle
from trafficlens.sources.tables import read_table


def flow_records(spark: SparkSession, folder: str) -> DataFrame:
    """Who sent how much to whom, over which protocol and when; a pause of over a minute ends a flow."""
    return flows.flow_records(read_table(spark, folder, "packet_log"))


FLOW_RECORDS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER w <= 60000000 THEN 0 ELSE 1 END AS begins
  FROM packet_log WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL
  WINDOW w AS (PARTITION BY src_ip, dst_ip, protocol ORDER BY ts)),
f AS (SELECT *, sum(begins) OVER (PARTITION BY src_ip, dst_ip, protocol ORDER BY ts) AS flow FROM p)
SELECT src_ip, dst_ip, protocol, make_timestamp(min(epoch_us(ts))) AS flow_start, make_timestamp(max(epoch_us(ts))) AS flow_end,
       count(*) AS packets, coalesce(sum(size_kb)::DOUBLE, 0) AS volume_kb
FROM f GROUP BY src_ip, dst_ip, protocol, flow
"""


def exposure_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Whom the busiest source may have reached, directly or through others, and when first."""
    packets = read_table(spark, folder, "packet_log")
    return flows.exposure(packets, flows.busiest_source(packets) or "", settle)


def rule_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """One incident for each burst of answers of a rule about a key."""
    packets, rules = read_table(spark, folder, "packet_log"), read_table(spark, folder, "traffic_rules")
    merged = settle(incidents.merge_answers(R.evaluate_rules(packets, rules, SPELLS)), "incidents")
    return incidents.incident_traffic(merged, R.small(R.validate_rules(rules).where("valid")), packets)


RULE_INCIDENTS_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN window_start <= lag(window_end) OVER w THEN 0 ELSE 1 END AS begins
  FROM ({EVALUATE_RULES_SQL}) WINDOW w AS (PARTITION BY rule_id, key ORDER BY window_start)),
b AS (SELECT *, sum(begins) OVER (PARTITION BY rule_id, key ORDER BY window_start) AS incident FROM a),
i AS (
  SELECT rule_id, key, min(window_start) AS incident_start, max(window_end) AS incident_end, count(*) AS windows, max(volume_kb) AS max_kb
  FROM b GROUP BY rule_id, key, incident),
d AS (SELECT rule_id, dimension FROM (WITH {VALIDATED_RULES_CTE} SELECT * FROM rules)),
p AS (SELECT 'src_ip' AS dimension, src_ip AS key, epoch_us(ts) AS us, size_kb FROM packet_log WHERE size_kb IS NOT NULL
      UNION ALL SELECT 'protocol', protocol, epoch_us(ts), size_kb FROM packet_log WHERE size_kb IS NOT NULL)
SELECT i.*, count(*) AS packets, sum(size_kb)::DOUBLE AS volume_kb
FROM i JOIN d USING (rule_id) JOIN p ON p.dimension = d.dimension AND p.key = i.key
  AND p.us >= epoch_us(incident_start) AND p.us < epoch_us(incident_end)
GROUP BY ALL
"""
