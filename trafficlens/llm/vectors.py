"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors whose projection on it exceeds a threshold.
Two vectors at a small angle share some filter with near certainty, two random ones hardly
ever do.  Directions come from a random product code: the space is turned at random and
cut into blocks, and every choice of one code vector per block is a direction.  So a
vector's filters are found block by block, dropping beginnings that no ending can save,
without looking at all directions.  Vectors of one filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.components import components
from trafficlens.llm.buckets import chunk_pairs, groups, shared_first
from trafficlens.llm.tables import settled
from trafficlens.sources.tables import read_table

LEAST_COSINE = 0.9
#: Blocks of a direction, and independent codes.  Directions of one code are alike in parts, so a
#: vector can be far from all of them; several codes even that out.
BLOCKS = 2
TURNS = 16
#: Filters that two vectors at the least cosine share on average, over all codes.
SHARED = 12.0
#: Unlike vectors that a vector meets in its filters, on average.
UNLIKE = 2_000.0
#: Most vectors of a filter that one comparison step takes from either side.
CHUNK = 512


@dataclass(frozen=True)
class CapFilters:
    """``codes`` code vectors per block and the least projection, in units of 1 / sqrt(dimensions)."""

    codes: int
    least: float

    @classmethod
    def for_size(cls, rows: int, size: int, cosine: float) -> CapFilters:
        """The narrowest caps needed to keep the number of unlike vectors met in bounds.

        ``rows`` vectors of ``size`` dimensions; for any number, like vectors share ``SHARED`` filters.
        """
        t = np.linspace(-1, 1, 4001)[1:-1]
        density = (1 - t**2) ** ((size - 3) / 2) if size > 1 else np.ones(len(t))
        density /= density.sum()
        beyond = np.cumsum(density[::-1])[::-1]
        for least in np.arange(min(1.5, math.sqrt(size) / 2), math.sqrt(size) - 0.1, 0.05):
            level = least / math.sqrt(size)
            # a like vector's projection, given the first one's
            needed = (level - cosine * t) / np.sqrt((1 - cosine**2) * (1 - t**2))
            also = np.interp(needed, t, beyond, left=1.0, right=0.0)
            filters = SHARED / max((density * also)[t >= level].sum(), 1e-12)
            if rows * filters * np.interp(level, t, beyond) ** 2 <= UNLIKE:
                break
        return cls(math.ceil((filters / TURNS) ** (1 / BLOCKS)), float(least))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter of every cap that holds a vector; ``vectors`` have length 1."""
        found = [self.decode_turn(vectors, turn) for turn in range(TURNS)]
        return np.concatenate([row for row, _ in found]), np.concatenate([
            code + turn * self.codes**BLOCKS for turn, (_, code) in enumerate(found)])

    def decode_turn(self, vectors: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        row, found, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        rotation, codes = code_vectors(vectors.shape[1], self.codes, turn)
        blocks = np.array_split(vectors @ rotation, BLOCKS, axis=1)
        parts = [block @ code for block, code in zip(blocks, codes)]
        for n, part in enumerate(parts):
            # the best that the blocks to come can add
            rest = sum((later.max(axis=1) for later in parts[n + 1:]), np.zeros(len(vectors)))
            grown = total[:, None] + part[row]
            at, code = np.nonzero(grown + rest[row][:, None] >= self.least)
            row, found, total = row[at], found[at] * self.codes + code, grown[at, code]
        return row, found


@lru_cache(maxsize=TURNS)
def code_vectors(size: int, codes: int, turn: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and the code vectors of each block, scaled so that projections have deviation 1."""
    rng = np.random.default_rng([size, codes, turn])
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0] * math.sqrt(size / BLOCKS)
    blocks = [rng.normal(size=(len(block), codes)) for block in np.array_split(np.arange(size), BLOCKS)]
    return rotation, [block / np.maximum(np.linalg.norm(block, axis=0), 1e-12) for block in blocks]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, without overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def memberships(classes: DataFrame, filters: dict[int, tuple[int, CapFilters]]) -> DataFrame:
    """A row for each vector and filter that holds it, with the vector and all its filters.

    ``filters`` has the first number and the filters of each length of vector.
    """
    def decode(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            sizes = batch.column(3).to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for at in range(0, same.num_rows, 500):
                    yield decoded(same.slice(at, 500), *filters[size])

    def decoded(part: pa.RecordBatch, first: int, caps: CapFilters) -> pa.RecordBatch:
        vectors = part.column(4).flatten().to_numpy().reshape(part.num_rows, -1)
        row, found = caps.decode(unit(vectors))
        order = np.lexsort((found, row))
        row, found = row[order], found[order] + first
        ends = np.searchsorted(row, np.arange(part.num_rows + 1))
        own = [found[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        data = [vector.tobytes() for vector in vectors]
        return pa.RecordBatch.from_arrays(
            [pa.array(found), *(part.column(n).take(pa.array(row)) for n in range(3)),
             pa.array([data[i] for i in row], pa.binary()), pa.array([own[i] for i in row], pa.binary())],
            names=["filter", "id", "key", "copies", "vector", "filters"])

    return classes.select("id", "key", "copies", F.size("vector").alias("size"), "vector").mapInArrow(
        decode, "filter long, id long, key long, copies long, vector binary, filters binary")


def compared(cosine: float, kind: type):
    """Links within each group of vectors: per vector, how many, and one linked to all others it reaches."""
    def compare(batches: Iterator[pa.RecordBatch]):
        for group in groups(batches, 3):
            if group.num_rows < 2:
                continue
            here, i, j = (group.column(n)[0].as_py() for n in range(3))
            # by id, so that the first of some rows has the smallest
            group = group.take(pa.array(np.lexsort((group.column(5).to_numpy(), group.column(4).to_numpy()))))
            side, ids, keys, copies = (group.column(n).to_numpy() for n in range(3, 7))
            vectors = unit(np.frombuffer(b"".join(group.column(7).to_pylist()), kind).reshape(len(ids), -1))
            linked = np.triu(vectors @ vectors.T >= cosine, 1)
            if i != j:
                linked &= side[:, None] != side
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            new = shared_first([np.frombuffer(own, np.int64) for own in group.column(8).to_pylist()], a, b, here)
            a, b = a[new], b[new]
            n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            least = np.arange(len(ids))
            while True:  # the first row that links within the group reach
                before = least.copy()
                np.minimum.at(least, a, before[b])
                np.minimum.at(least, b, before[a])
                if (least == before).all():
                    break
            some = np.flatnonzero(n)
            first = least[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[some], keys[some], ids[first], keys[first], n[some].astype(np.int64))],
                names=["id", "key", "first_id", "first_key", "n"])
    return compare


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = LEAST_COSINE) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id``, ``kept``: one row for each row of ``df``.

    Equal vectors are compared as one and count as links of each other.  Vectors are
    compared with those of their own length.  Null and zero vectors, those with null or
    non-finite components and those without an id link with nothing.  Different vectors
    that share an id have links and components of their own.
    """
    vector = F.col(vector_col)
    single = df.schema[vector_col].dataType.simpleString() == "array<float>"
    rows = df.select(F.col(id_col).cast("long").alias("id"), (vector if single else vector.cast("array<double>")).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    # 96 bits tell different vectors apart
    key = [F.xxhash64("vector").alias("key"), F.hash("vector").alias("check")]
    good = rows.where(F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull())
    classes = settled(good.groupBy(*key).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector-classes")
    filters, first = {}, 0
    for size, count in sorted(classes.groupBy(F.size("vector")).count().collect()):
        filters[size] = first, CapFilters.for_size(count, max(size, 2), cosine)
        first += TURNS * filters[size][1].codes ** BLOCKS
    members = settled(memberships(classes, filters), "vector-filters")
    # a class is known by its smallest id, and by its hash where it shares that id
    pairs = chunk_pairs(members, "filter", CHUNK, ("id", "key"))
    links = settled(pairs.select(
        "filter", "i", "j", "side", "id", "key", "copies", "vector", "filters").mapInArrow(
        compared(cosine, np.float32 if single else np.float64),
        "id long, key long, first_id long, first_key long, n long"), "vector-links")
    ends = links.select(F.struct("id", "key").alias("a"), F.struct(
        F.col("first_id").alias("id"), F.col("first_key").alias("key")).alias("b"))
    reached = components(ends).select("node.id", "node.key", F.col("component.id").alias("component"))
    found = (classes.drop("vector")
             .join(links.groupBy("id", "key").agg(F.sum("n").alias("n")), ["id", "key"], "left")
             .join(reached, ["id", "key"], "left")
             .select("key", "check", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    own = rows.select("id", F.when(usable & F.col("id").isNotNull(), key[0]).alias("key"), key[1])
    return own.join(found, ["key", "check"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links at cosine 0.9 and the component they put it in."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
