"""Mixing sources of text to target weights.

Sources share a budget of words by weight, but none is used more often than a set number
of times.  A source then takes all its documents as many whole times as fit, and some of
them once more.  Which ones is a subset-sum problem over lengths: documents are counted by
exact length, each length gives its proportional part, and a bounded-knapsack programme
fits the rest of the budget to the word.  A seeded hash picks the documents of a length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import settled
from trafficlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_TIMES = 2.0
#: Most words that the knapsack programme fits; the rest is spread over all lengths.
KNAPSACK_WORDS = 1 << 15


def shared_budget(sizes: list[float], weights: list[float], budget: float, most: float) -> list[float]:
    """``budget`` split by weight, none above ``most`` times its size; what is over goes to the rest."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        whole = sum(weights[i] for i in open_)
        full = {i for i in open_ if budget * weights[i] / whole >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else budget * weights[i] / whole
        if not full:
            break
        budget -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def spread(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length make up ``budget`` words, the same share of every length.

    Words that are too few for one more document pass on to the next length.  Python's
    integers keep the products exact at any size.
    """
    total, owed, taken = sum(map(int.__mul__, lengths, counts)), 0, []
    for length, count in zip(lengths, counts):
        owed += length * count * budget  # in parts of a word, ``total`` to the word
        taken.append(min(count, owed // (length * total)) if length else 0)
        owed -= taken[-1] * length * total
    return taken


def fitted(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``."""
    order = np.argsort(lengths, kind="stable")
    sizes, most = lengths[order].tolist(), counts[order].tolist()
    if budget >= sum(map(int.__mul__, sizes, most)):
        return counts.copy()
    # about half a document of each length is left to the knapsack
    reserve, left, taken = min(sum(sizes) // 2, KNAPSACK_WORDS // 2), budget, np.zeros(len(counts), np.int64)
    while left > reserve:
        open_ = [(i, size, n - int(taken[i])) for i, size, n in zip(order.tolist(), sizes, most) if size <= left and n > taken[i]]
        more = spread([size for _, size, _ in open_], [n for *_, n in open_], left - reserve)
        if not any(more):
            break
        for (i, size, _), n in zip(open_, more):
            taken[i] += n
            left -= n * size
        if left <= KNAPSACK_WORDS:
            break
    # bit w of a number is set if w words can be taken with the parts so far; a shuffled order favours no length
    reached, parts = [1], []
    for i in np.random.default_rng(0).permutation(np.flatnonzero((counts > taken) & (lengths > 0) & (lengths <= left))):
        rest, part = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while rest and not reached[-1] >> left & 1:
            part = min(part, rest)
            reached.append((reached[-1] | reached[-1] << part * int(lengths[i])) & ((1 << left + 1) - 1))
            parts.append((i, part))
            rest, part = rest - part, 2 * part
    words = reached[-1].bit_length() - 1
    for before, (i, part) in zip(reached[-2::-1], parts[::-1]):
        if not before >> words & 1:
            taken[i] += part
            words -= part * int(lengths[i])
    return taken


def mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_TIMES, seed: int = 0,
        further: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target``, ``times``: one row for each row of ``df``.

    The row's own ``further`` columns follow, so that rows without an id, or with the id of
    another row, need no join to find their text.

    Sizes are words; ``share`` times all words is the budget.  Sources take ``weights`` in
    turn, by code point with the null source last, and are taken to be few enough to list.
    ``times`` says how often the mix holds the document, which never depends on the order
    of rows.  A null text has size 0.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    own = [f"own_{name}" for name in further]
    sized = settled(df.select(
        F.col(id_col).alias("id"),
        # null and any name as one kind of key
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"), F.shiftright(draw, 56).cast("int").alias("part"),
        *(F.col(name).alias(alias) for name, alias in zip(further, own))), "mix-sizes")
    parts = settled(sized.groupBy("key", "size", "part").count(), "mix-lengths")
    found = {row[0]: row[1] for row in parts.groupBy("key").agg(F.sum(F.col("size") * F.col("count"))).collect()}
    keys = sorted(found, key=lambda key: (key == "", key))
    sizes = [found[key] for key in keys]
    targets = shared_budget(sizes, [weights[i % len(weights)] for i in range(len(keys))], share * sum(sizes), most)
    plan = df.sparkSession.createDataFrame(
        [(key, size, target, int(target // size) if size else 0) for key, size, target in zip(keys, sizes, targets)],
        "key string, source_size long, target double, whole int")

    def quotas(of: pd.DataFrame) -> pd.DataFrame:
        budget = round(of["target"][0] - of["whole"][0] * of["source_size"][0])
        return pd.DataFrame({"key": of["key"], "size": of["size"],
                             "quota": fitted(of["size"].to_numpy(), of["count"].to_numpy(), budget)})

    lengths = parts.groupBy("key", "size").agg(F.sum("count").alias("count"))
    quota = lengths.join(F.broadcast(plan), "key").groupBy("key").applyInPandas(quotas, "key string, size long, quota long")
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    of_part = parts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).join(quota, ["key", "size"]).select(
        "key", "size", "part", (F.col("quota") - F.col("before")).alias("left"))
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "id", *own))
    return (
        sized.withColumn("place", place).join(of_part, ["key", "size", "part"]).join(F.broadcast(plan), "key")
        .select(F.col("id").alias(id_col), "size", "source_size", "target",
                (F.col("whole") + (F.col("place") <= F.col("left")).cast("int")).alias("times"),
                *(F.col(alias).alias(name) for name, alias in zip(further, own))))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
