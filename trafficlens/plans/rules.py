"""Jobs over the standing rules: validation, answers, replay, results and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import report
from trafficlens.operators import rules as R
from trafficlens.operators.keys import stack_dimensions
from trafficlens.operators.periods import MESSAGES
from trafficlens.operators.volume import windowed_volume
from trafficlens.operators import detect
from trafficlens.schema import RESULT_SCHEMA
from trafficlens.session import store_path
from trafficlens.sources.results import newest_version, publish_version, read_back, replace_table
from trafficlens.sources.tables import read_table

VALIDATION_COLUMNS = [
    "rule_id", "valid", "reject_reason", "dimension", "kind", "param", "window_s", "slide_s", "k",
]
RESULT_COLUMNS = R.RESULT_COLUMNS


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "packet_log"), read_table(spark, folder, "traffic_rules")


def rule_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule with a valid flag, its first failed check and normalized fields."""
    return R.validate_rules(read_table(spark, folder, "traffic_rules")).select(VALIDATION_COLUMNS)


def evaluate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All valid rules answered over the whole packet history in one job."""
    packets, rules = _inputs(spark, folder)
    return R.evaluate_rules(packets, rules)


def standing_rules_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid rule answered over the time it was registered; the answers are
    published as a new version of the results table and read back, and the
    rejected rules written to a table of their own."""
    packets, rules = _inputs(spark, folder)
    root = store_path(spark, "standing_rules_batch", folder)
    rejected = R.validate_rules(rules).where(~F.col("valid")).select("rule_id", "reject_reason", "label")
    replace_table(rejected, f"{root}/rejected_rules")
    publish_version(R.replay_rules(packets, rules), f"{root}/results")
    return read_back(spark, newest_version(spark, f"{root}/results"), RESULT_SCHEMA, RESULT_COLUMNS)


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of evaluate_rules published as a new version of the results table,
    which replaces the last one for readers, and read back."""
    packets, rules = _inputs(spark, folder)
    path = store_path(spark, "rule_results", folder) + "/results"
    publish_version(R.evaluate_rules(packets, rules), path)
    return read_back(spark, newest_version(spark, path), RESULT_SCHEMA, RESULT_COLUMNS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's newest non-empty answer."""
    packets, rules = _inputs(spark, folder)
    return report.latest_snapshot(R.evaluate_rules(packets, rules)).select(RESULT_COLUMNS)


def result_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule answer per window as a chart message."""
    packets, rules = _inputs(spark, folder)
    valid = R.validate_rules(rules).where("valid")
    return report.result_payload(R.evaluate_rules(packets, rules, MESSAGES), valid).select(
        "rule_id", "window_start", "window_end", "type", "names", "nums", "payload"
    )


def _monitor_mix(packets: DataFrame) -> DataFrame:
    vol = windowed_volume(stack_dimensions(packets), 10, 2, ["dimension"])
    return detect.traffic_share(vol, ["dimension"])


def monitor_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic mix of each ten-second window as the two monitor messages."""
    packets = read_table(spark, folder, "packet_log")
    return report.monitor_payload(_monitor_mix(packets)).select(
        "window_start", "window_end", "type", "names", "nums", "payload"
    )


FEED_COLUMNS = ["feed", "type", "window_start", "window_end", "names", "nums", "payload"]


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The latest non-empty answer of every rule and of both monitor
    dimensions as chart payloads; the feed table is replaced on each run."""
    packets, rules = _inputs(spark, folder)
    valid = R.validate_rules(rules).where("valid")
    answers = report.latest_snapshot(R.evaluate_rules(packets, rules))
    rule_msgs = report.result_payload(answers, valid).withColumn("feed", F.col("rule_id").cast("string"))
    mix = report.latest_snapshot(_monitor_mix(packets), ["dimension"])
    monitor_msgs = report.monitor_payload(mix).withColumn("feed", F.col("type"))
    feeds = rule_msgs.select(FEED_COLUMNS).unionByName(monitor_msgs.select(FEED_COLUMNS))
    path = store_path(spark, "dashboard_feed", folder) + "/feeds"
    replace_table(feeds, path)
    return spark.read.parquet(path).select(FEED_COLUMNS)


def rule_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For every valid rule: windows and rows answered, first and last answer,
    largest volume; rules that never fired have zeros and nulls."""
    packets, rules = _inputs(spark, folder)
    valid = R.validate_rules(rules).where("valid")
    return R.rule_activity(R.evaluate_rules(packets, rules, MESSAGES), valid)


# --- reference SQL ----------------------------------------------------------

VALIDATED_RULES_CTE = """rv AS (
  SELECT rule_id, label, created_at, cancelled_at, param, window_s,
         coalesce(slide_s, 1) AS slide_s, kind AS kind_raw,
         CASE WHEN dimension IN ('src_ip', 'IP') THEN 'src_ip'
              WHEN dimension IN ('protocol', 'Protocol') THEN 'protocol' END AS dim
  FROM traffic_rules),
rc AS (
  SELECT *,
         CASE WHEN dim IS NULL THEN 'bad_dimension'
              WHEN kind_raw IS NULL OR kind_raw NOT IN ('topk', 'devx', 'bandh') THEN 'bad_kind'
              WHEN param IS NULL OR isnan(param) OR (kind_raw = 'topk' AND param < 0)
                   OR (kind_raw = 'bandh' AND (param < 0 OR param > 1)) THEN 'bad_param'
              WHEN window_s IS NULL OR window_s < 1 OR slide_s < 1 OR window_s % slide_s <> 0
                   THEN 'bad_window' END AS reject_reason
  FROM rv),
rules AS (
  SELECT rule_id, label, created_at, cancelled_at, reject_reason IS NULL AS valid, reject_reason,
         CASE WHEN reject_reason IS NULL THEN dim END AS dimension,
         CASE WHEN reject_reason IS NULL THEN kind_raw END AS kind,
         param, window_s, slide_s::INTEGER AS slide_s,
         CASE WHEN reject_reason IS NULL AND kind_raw = 'topk'
              THEN trunc(least(param, 2147483647))::INTEGER END AS k
  FROM rc)"""

RULE_VALIDATION_SQL = f"""
WITH {VALIDATED_RULES_CTE}
SELECT rule_id, valid, reject_reason, dimension, kind, param, window_s, slide_s, k FROM rules
"""


def _answers_cte(registered: bool) -> str:
    seen = (
        "AND p.us >= epoch_us(r.created_at) "
        "AND (r.cancelled_at IS NULL OR p.us < epoch_us(r.cancelled_at))"
        if registered
        else ""
    )
    closed = "AND (cancelled_at IS NULL OR we <= epoch_us(cancelled_at))" if registered else ""
    return f"""{VALIDATED_RULES_CTE},
p AS (
  SELECT 'src_ip' AS dimension, src_ip AS key, epoch_us(ts) AS us, size_kb FROM packet_log
  WHERE src_ip IS NOT NULL AND size_kb IS NOT NULL
  UNION ALL
  SELECT 'protocol', protocol, epoch_us(ts), size_kb FROM packet_log
  WHERE protocol IS NOT NULL AND size_kb IS NOT NULL),
ex AS (
  SELECT r.rule_id, r.kind, r.param, r.k, r.window_s, r.cancelled_at, p.key, p.size_kb,
         (p.us - ((p.us % (r.slide_s * 1000000)) + r.slide_s * 1000000) % (r.slide_s * 1000000))
           AS pane, r.slide_s,
         unnest(range(r.window_s // r.slide_s)) AS i
  FROM p JOIN rules r ON p.dimension = r.dimension
  WHERE r.valid {seen}),
vol AS (
  SELECT rule_id, kind, param, k, cancelled_at, pane - i * slide_s * 1000000 AS ws,
         pane - i * slide_s * 1000000 + window_s * 1000000 AS we, key, sum(size_kb) AS v
  FROM ex GROUP BY ALL),
sc AS (
  SELECT *, v::DOUBLE / (sum(v) OVER w)::DOUBLE AS share,
         round(abs(v::DOUBLE - (sum(v) OVER w)::DOUBLE / count(*) OVER w)
               / nullif(stddev_pop(v::DOUBLE) OVER w, 0), 9) AS z,
         row_number() OVER (PARTITION BY rule_id, ws ORDER BY v DESC, key) AS rank
  FROM vol WHERE v > 0 {closed}
  WINDOW w AS (PARTITION BY rule_id, ws)),
answers AS (
  SELECT rule_id, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, key,
         v::DOUBLE AS volume_kb,
         CASE kind WHEN 'topk' THEN rank::DOUBLE WHEN 'bandh' THEN share ELSE z END AS score,
         kind, rank
  FROM sc
  WHERE (kind = 'topk' AND rank <= k) OR (kind = 'bandh' AND share > param)
        OR (kind = 'devx' AND z > param))"""


EVALUATE_RULES_SQL = f"""
WITH {_answers_cte(False)}
SELECT rule_id, window_start, window_end, key, volume_kb, score FROM answers
"""

STANDING_RULES_BATCH_SQL = f"""
WITH {_answers_cte(True)}
SELECT rule_id, window_start, window_end, key, volume_kb, score FROM answers
"""

WRITE_RESULTS_SQL = EVALUATE_RULES_SQL

LATEST_SNAPSHOT_SQL = f"""
WITH {_answers_cte(False)}
SELECT rule_id, window_start, window_end, key, volume_kb, score FROM answers
WHERE (rule_id, window_end) IN (SELECT (rule_id, max(window_end)) FROM answers GROUP BY rule_id)
"""

RESULT_PAYLOAD_SQL = f"""
WITH {_answers_cte(False)},
msg AS (
  SELECT rule_id, window_start, window_end, kind AS type,
         list({{'name': key, 'num': volume_kb}}
              ORDER BY CASE WHEN kind = 'topk' THEN rank ELSE 0 END, key) AS data
  FROM answers GROUP BY ALL)
SELECT rule_id, window_start, window_end, type,
       list_transform(data, lambda e: e.name) AS names, list_transform(data, lambda e: e.num) AS nums,
       to_json({{'type': type, 'data': data}}) AS payload
FROM msg
"""

RULE_ACTIVITY_SUMMARY_SQL = f"""
WITH {_answers_cte(False)}
SELECT r.rule_id, regexp_replace(r.label, '^\\s+|\\s+$', '', 'g') AS label,
       count(DISTINCT a.window_start) AS windows, count(a.rule_id) AS result_rows,
       min(a.window_end) AS first_window_end, max(a.window_end) AS last_window_end,
       max(a.volume_kb) AS max_volume_kb
FROM rules r LEFT JOIN answers a ON a.rule_id = r.rule_id
WHERE r.valid
GROUP BY r.rule_id, r.label
"""
