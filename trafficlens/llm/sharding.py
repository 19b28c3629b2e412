"""Deals documents to shards that stand in racks, and racks in regions.

Every level is a weighted draw: each child of a region or rack draws a number from the hash
of the document's id and the child's name, divides it by its weight, and the least one wins.
Draws don't depend on each other, so when a weight changes, documents move only into or out
of the regions, racks and shards whose weights change with it; the others keep what they have.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.columns import bound
from trafficlens.llm.tables import settled
from trafficlens.sources.tables import read_table

SHARDS = 8


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def layout(shards: int) -> list[Shard]:
    """Two regions with two racks of two shards; every further shard is a region of its own.

    A new shard therefore takes documents from all others, and no other shard gains any.
    """
    if shards < SHARDS:
        raise ValueError(f"at least {SHARDS} shards, not {shards}")
    first = [Shard(i, f"region-{i // 4}", f"rack-{i // 2}") for i in range(SHARDS)]
    return first + [Shard(i, f"region-{i - SHARDS + 2}", f"rack-{i - SHARDS + 4}") for i in range(SHARDS, shards)]


def draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw of the rate ``weight``: the least of several is a child's with
    the chance that its weight has among them."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)


def winner(key: Column, path: str, children: Mapping[str, tuple[float, Column]]) -> Column:
    """What the child with the least draw leads to; ties go to the first name."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    least = F.least(*[F.struct(draw(key, f"{path}/{name}", weight).alias("draw"), F.lit(name).alias("name"))
                      for name, (weight, _) in sorted(children.items())])["name"]

    def below(chosen: Column) -> Column:
        names = iter(children.items())
        name, (_, leads_to) = next(names)
        way = F.when(chosen == name, leads_to)
        for name, (_, leads_to) in names:
            way = way.when(chosen == name, leads_to)
        return way

    return bound(least, below)


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The number of the shard that holds ``key``, found by way of its region and rack.

    Shards without weight get nothing.  A null key is a key like any other.
    """
    tree: dict[str, dict[str, dict[str, Shard]]] = {}
    for shard in shards:
        if shard.weight < 0:
            raise ValueError(f"the weight of shard {shard.number} is negative")
        if shard.weight > 0:
            tree.setdefault(shard.region, {}).setdefault(shard.rack, {})[f"shard-{shard.number:06d}"] = shard
    if not tree:
        raise ValueError("no shard has a weight")
    regions = {}
    for region, racks in tree.items():
        within = {rack: (sum(s.weight for s in held.values()),
                         winner(key, f"{region}/{rack}", {name: (s.weight, F.lit(s.number)) for name, s in held.items()}))
                  for rack, held in racks.items()}
        regions[region] = (sum(weight for weight, _ in within.values()), winner(key, region, within))
    return winner(key, "", regions)


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Numbers the rows of each ``group`` from 0 in ``order``, without gaps.

    Rows are sorted by ranges, so that a large group spreads over many tasks; the number of a
    row is its place within its range plus the rows of the group in earlier ranges.
    """
    # a row's place in the input, last, splits ranges of equal rows
    placed = settled(rows.withColumn("_input", F.monotonically_increasing_id()), "rows-to-number")
    keys = [group, *order, "_input"]
    ranges = settled(placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
        {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "numbered-rows")
    found = ranges.groupBy(group, "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    # a window holds one row for each range that the group reaches into
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.select(group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return ranges.join(starts, [group, "_range"]).withColumn(name, F.col("_at") + F.col("_start")).drop(
        "_input", "_range", "_at", "_start")


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document and its ``slot`` there, in the order of ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``grown_shard`` is the
    document's shard if there were one more.  ``size`` is one more than the text's UTF-8
    bytes; a null text has none, and the checksum of an empty one.  Only the id and the number
    of shards decide, so rows with equal ids share a shard, as do all rows without an id.
    """
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(key, layout(shards)).alias("shard"), shard_of(key, layout(shards + 1)).alias("grown_shard"))
    return numbered(rows, "shard", ["doc_id", "size", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards."""
    return shard_rows(read_table(spark, folder, "documents"))
