"""Shaping answers for consumers: summaries, latest answers and chart payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.volume import units_to_kb
from trafficlens.schema import MONITOR_TYPES


def result_summary(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per window: rows returned, largest and smallest volume with the smallest
    key holding each, and the mean of the returned volumes only."""
    return rows.groupBy(*group_cols, "window_start", "window_end").agg(
        F.count("*").alias("n_keys"),
        units_to_kb(F.max("volume_units")).alias("max_kb"),
        F.min_by("key", F.struct(-F.col("volume_units"), F.col("key"))).alias("max_key"),
        units_to_kb(F.min("volume_units")).alias("min_kb"),
        F.min_by("key", F.struct(F.col("volume_units"), F.col("key"))).alias("min_key"),
        (units_to_kb(F.sum("volume_units")) / F.count("*")).alias("avg_kb"),
    )


def latest_snapshot(results: DataFrame, by: Sequence[str] = ("rule_id",)) -> DataFrame:
    """Keep each rule's newest non-empty answer: its rows at its largest window_end.

    Each partition drops all but its own newest rows before anything is shuffled.
    """
    newest = F.rank().over(Window.partitionBy(*by).orderBy(F.col("window_end").desc()))
    return results.withColumn("newest", newest).where(F.col("newest") == 1).drop("newest")


def _payload(type_col, names, nums) -> F.Column:
    data = F.zip_with(names, nums, lambda name, num: F.struct(name.alias("name"), num.alias("num")))
    return F.to_json(F.struct(type_col.alias("type"), data.alias("data")))


def package(
    rows: DataFrame,
    group_cols: Sequence[str],
    type_col: str,
    num_col: str,
    order_col: str | None = None,
) -> DataFrame:
    """One message per group: ``names`` and ``nums`` as parallel arrays and
    ``payload`` as ``{"type": ..., "data": [{"name": ..., "num": ...}]}``.

    Entries are ordered by ``order_col`` when it is not null, else by key in
    code-point order.  A message holds one answer, so its size is that of the
    answer (k rows for top-k, fewer than 1/h for shares above h).
    """
    order = F.col(order_col).cast("double") if order_col else F.lit(None).cast("double")
    grouped = rows.groupBy(*group_cols, type_col).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.coalesce(order, F.lit(0.0)).alias("o"),
                    F.col("key").alias("name"),
                    F.col(num_col).cast("double").alias("num"),
                )
            )
        ).alias("entries")
    )
    return grouped.select(
        *group_cols,
        F.col(type_col).alias("type"),
        F.transform("entries", lambda e: e["name"]).alias("names"),
        F.transform("entries", lambda e: e["num"]).alias("nums"),
    ).withColumn("payload", _payload(F.col("type"), F.col("names"), F.col("nums")))


def result_payload(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Chart messages of rule answers; ``rules`` supplies each rule's normalized kind.

    Answers that come whole, with ``names`` and ``nums``, need no grouping.
    """
    rows = results.join(F.broadcast(rules.select("rule_id", "kind")), "rule_id")
    if "names" in results.columns:
        return rows.withColumnRenamed("kind", "type").withColumn("payload", _payload(F.col("type"), F.col("names"), F.col("nums")))
    rows = rows.withColumn(
        "order", F.when(F.col("kind") == "topk", F.col("score"))
    )
    return package(rows, ["rule_id", "window_start", "window_end"], "kind", "volume_kb", "order")


def monitor_payload(mix: DataFrame) -> DataFrame:
    """The two monitor messages per window: default_ip for addresses, default_pro
    for protocols, each tagged with its own type."""
    type_map = F.create_map(*[F.lit(x) for kv in MONITOR_TYPES.items() for x in kv])
    rows = mix.withColumn("mtype", F.element_at(type_map, F.col("dimension")))
    return package(rows, ["window_start", "window_end"], "mtype", "share")
