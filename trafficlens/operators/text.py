"""Text of the sender log: words, word counts and rate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.fields import DECIMAL_PATTERN, split_fields, strip_space

# A rate line as the traffic simulator logs it each second.
RATE_LINE_PATTERN = (
    rf"^({DECIMAL_PATTERN}) KB\(s\) of packets passed through in ({DECIMAL_PATTERN}) seconds, "
    rf"flow rate is: ({DECIMAL_PATTERN}) MB/s\.$"
)


def tokenize(lines: DataFrame, column: str = "value", keep=()) -> DataFrame:
    """One row per piece of each non-null line split at every single space,
    with ``pos`` from 1; empty pieces and case are kept."""
    return lines.where(F.col(column).isNotNull()).select(
        *keep, F.posexplode(split_fields(column)).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame, column: str = "value", group_cols=()) -> DataFrame:
    """Occurrences of each word (a partial and final aggregate, so a frequent
    word is combined on the map side)."""
    words = lines.where(F.col(column).isNotNull()).select(
        *group_cols, F.explode(split_fields(column)).alias("word")
    )
    return words.groupBy(*group_cols, "word").agg(F.count("*").alias("n"))


def parse_rate_log(log: DataFrame) -> DataFrame:
    """Rate lines parsed into KB, seconds and MB/s; other lines (operator notes,
    blanks, nulls) get ``is_rate`` false and null numbers."""
    v = strip_space(F.col("value"))
    is_rate = F.coalesce(v.rlike(RATE_LINE_PATTERN), F.lit(False))

    def number(i: int):
        return F.when(is_rate, F.regexp_extract(v, RATE_LINE_PATTERN, i).try_cast("double"))

    return log.select(
        "source_id",
        "logged_at",
        is_rate.alias("is_rate"),
        number(1).alias("kb"),
        number(2).alias("seconds"),
        number(3).alias("rate_mb_s"),
    )
