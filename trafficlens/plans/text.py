"""Jobs over the senders' rate log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import text
from trafficlens.sources.tables import read_table


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each log line as one row per space-separated word, with its position."""
    log = read_table(spark, folder, "source_log")
    return text.tokenize(log, keep=("source_id", "logged_at")).select("source_id", "logged_at", "pos", "word")


TOKENIZE_SQL = """
SELECT source_id, make_timestamp(epoch_us(logged_at)) AS logged_at,
       generate_subscripts(string_split(value, ' '), 1)::INTEGER AS pos,
       unnest(string_split(value, ' ')) AS word
FROM source_log WHERE value IS NOT NULL
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated word of the log."""
    return text.word_count(read_table(spark, folder, "source_log"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM source_log WHERE value IS NOT NULL)
GROUP BY word
"""


def rate_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Rate lines parsed into volume, elapsed time and rate."""
    return text.parse_rate_log(read_table(spark, folder, "source_log"))


_NUM = "([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
RATE_LOG_PARSE_SQL = f"""
WITH t AS (
  SELECT source_id, logged_at, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM source_log),
m AS (
  SELECT *, coalesce(regexp_full_match(v,
      '{_NUM} KB\\(s\\) of packets passed through in {_NUM} seconds, flow rate is: {_NUM} MB/s\\.'), FALSE)
      AS is_rate
  FROM t)
SELECT source_id, make_timestamp(epoch_us(logged_at)) AS logged_at, is_rate,
       CASE WHEN is_rate THEN TRY_CAST(regexp_extract(v, '^{_NUM}', 1) AS DOUBLE) END AS kb,
       CASE WHEN is_rate THEN TRY_CAST(regexp_extract(v, 'through in {_NUM} seconds', 1) AS DOUBLE) END AS seconds,
       CASE WHEN is_rate THEN TRY_CAST(regexp_extract(v, 'rate is: {_NUM} MB', 1) AS DOUBLE) END AS rate_mb_s
FROM m
"""
