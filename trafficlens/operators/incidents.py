"""Answers of standing rules merged into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros
from trafficlens.operators.keys import stack_dimensions
from trafficlens.operators.volume import second_panes, units_to_kb

DAY = 86_400 * MICROS


def merge_answers(answers: DataFrame) -> DataFrame:
    """One row for each rule, key and run of windows that overlap or touch.

    ``answers`` may come as runs already (see :data:`periods.SPELLS`), which are then joined on.
    """
    if "windows" not in answers.columns:
        answers = answers.withColumns({"windows": F.lit(1), "max_kb": F.col("volume_kb")})
    order = Window.partitionBy("rule_id", "key").orderBy("window_start")
    so_far = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("window_start") <= so_far, 0).otherwise(1)
    return answers.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(order)).groupBy("rule_id", "key", "incident").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"), F.sum("windows").alias("windows"),
        F.max("max_kb").alias("max_kb")).drop("incident")


def traffic_within(spans: DataFrame, packets: DataFrame) -> DataFrame:
    """``spans`` (``dimension``, ``key``, ``from_us``, ``to_us``) with their ``packets`` and ``volume_kb``.

    Bounds are whole seconds.  Each bound is put in order among the sums per second of its
    key and takes the running total there; the total at the end less that at the start is
    the span's, however many spans overlap.  Spans are cut at midnight, so that no task
    holds more than a day of a key.
    """
    day = F.explode(F.sequence(floor_micros(F.col("from_us"), DAY), floor_micros(F.col("to_us") - 1, DAY), F.lit(DAY)))
    cut = spans.select("dimension", "key", "from_us", "to_us").distinct().select("*", day.alias("day"))
    nothing = F.lit(None).cast("bigint")
    bounds = cut.select("dimension", "key", "day", "from_us", "to_us", F.explode(F.array(
        F.struct(F.greatest("from_us", "day").alias("t"), F.lit(-1).alias("sign")),
        F.struct(F.least("to_us", F.col("day") + DAY).alias("t"), F.lit(1).alias("sign")))).alias("b")).select(
        "dimension", "key", "day", "from_us", "to_us", "b.t", "b.sign", F.lit(0).cast("decimal(18,6)").alias("vol"), F.lit(0).alias("packets"))
    seconds = second_panes(stack_dimensions(packets)).select("dimension", "key", micros("ts").alias("t"), "vol", "packets")
    sums = seconds.select("dimension", "key", floor_micros(F.col("t"), DAY).alias("day"), nothing.alias("from_us"), nothing.alias("to_us"),
                          "t", F.lit(2).alias("sign"), "vol", "packets")
    # at equal times a bound comes before the second that begins there
    so_far = Window.partitionBy("dimension", "key", "day").orderBy("t", "sign").rowsBetween(Window.unboundedPreceding, 0)
    totals = bounds.unionByName(sums).select("*", F.sum("vol").over(so_far).alias("v"), F.sum("packets").over(so_far).alias("n"))
    signed = [F.when(F.col("sign") < 0, -F.col(name)).otherwise(F.col(name)) for name in ("n", "v")]
    found = totals.where("from_us is not null").groupBy("dimension", "key", "from_us", "to_us").agg(
        F.sum(signed[0]).alias("packets"), units_to_kb(F.sum(signed[1])).alias("volume_kb"))
    return spans.join(found, ["dimension", "key", "from_us", "to_us"])


def incident_traffic(merged: DataFrame, rules: DataFrame, packets: DataFrame) -> DataFrame:
    """Incidents with the traffic that their key sent meanwhile, answered windows or not.

    ``merged`` comes from :func:`merge_answers` and is read twice; ``rules`` gives each
    ``rule_id`` its ``dimension``.
    """
    spans = merged.join(rules.select("rule_id", "dimension"), "rule_id").withColumns(
        {"from_us": micros("incident_start"), "to_us": micros("incident_end")})
    return traffic_within(spans, packets).select(
        "rule_id", "key", "incident_start", "incident_end", "windows", "max_kb", "packets", "volume_kb")
