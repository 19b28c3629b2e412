"""Projecting packets onto the key of one or both dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.schema import DIMENSIONS


def check_dimension(dimension: str) -> str:
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    return dimension


def key_by(packets: DataFrame, dimension: str, time_col: str = "ts") -> DataFrame:
    """``(ts, key, size_kb)`` for one dimension; every row kept, nulls included."""
    check_dimension(dimension)
    return packets.select(
        F.col(time_col).alias("ts"), F.col(dimension).alias("key"), F.col("size_kb")
    )


def stack_dimensions(
    packets: DataFrame, dimensions=DIMENSIONS, time_col: str = "ts", keep=()
) -> DataFrame:
    """``(dimension, key, ts, size_kb)`` with one row per packet and dimension,
    from a single scan.  Rows with a null key or size are dropped, since no
    windowed question counts them."""
    for d in dimensions:
        check_dimension(d)
    stacked = packets.select(
        *keep,
        F.col(time_col).alias("ts"),
        "size_kb",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dimensions])
        ).alias("d"),
    )
    return stacked.select(*keep, "d.dimension", "d.key", "ts", "size_kb").where(
        F.col("key").isNotNull() & F.col("size_kb").isNotNull()
    )
