"""Comparing all rows of a bucket with each other, however many it has.

Buckets (hash buckets, filters) are split into chunks of bounded size.  Every pair of a
bucket's chunks is a group of its own, which one task compares in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_pairs(members: DataFrame, bucket: str, rows: int, key: tuple[str, ...] = ("id",)) -> DataFrame:
    """``members``, told apart by ``key``, once for every chunk its own is compared with.

    The groups are (``bucket``, ``i``, ``j``), stored together and in order; ``side`` is the
    row's own chunk.  Chunks have about ``rows`` rows.  Buckets of one row are left out.
    """
    chunks = members.groupBy(bucket).count().where("count > 1").select(
        bucket, F.ceil(F.col("count") / rows).cast("int").alias("chunks"))
    return (members.join(chunks, bucket)
            .withColumn("side", F.pmod(F.xxhash64(*key, F.lit(1)), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other"))
            .drop("chunks", "other")
            .repartition(bucket, "i", "j").sortWithinPartitions(bucket, "i", "j"))


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` columns; the input is sorted by them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        key = np.stack([table.column(i).to_numpy() for i in range(keys)])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def shared_first(filters: list[np.ndarray], a: np.ndarray, b: np.ndarray, here: int) -> np.ndarray:
    """Whether ``here`` is the least filter that the rows ``a`` and ``b`` share."""
    width = max(map(len, filters))
    table = np.stack([np.pad(own, (0, width - len(own)), constant_values=-1) for own in filters])
    table[table >= here] = -1
    earlier = np.zeros(len(a), bool)
    for n in range(int((table >= 0).sum(axis=1).max(initial=0))):
        column = table[a, n]
        earlier |= (column[:, None] == table[b]).any(axis=1) & (column >= 0)
    return ~earlier
