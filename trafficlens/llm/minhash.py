"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents are sets of shingles, runs of a few words.  Sets that agree in all rows of some band of
their MinHash signatures are candidates.  Their signatures are compared batch by batch;
a pair is dropped as soon as the chance that its similarity reaches the threshold, given
the matches so far, is below a set miss probability.  Survivors are verified on full sets.

Large groups of near copies need no comparison of all pairs: each document is first
verified against the best-connected one of its buckets.  Only documents of a bucket that
are still in different components after that are compared with each other, by blocks: a
block's full sets meet in one task, and only links leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.buckets import chunk_pairs, groups, shared_first
from trafficlens.llm.components import components
from trafficlens.llm.tables import settled
from trafficlens.llm.worker import forget
from trafficlens.sources.tables import read_table

#: Words of a shingle, unless said otherwise.
SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in percent.
LEAST_PERCENT = 80
#: A pair at the threshold shares no band with probability (1 - 0.8**7)**36, 0.0002.
BANDS, ROWS = 36, 7
#: Signature entries compared at a time, and the probability of dropping a pair wrongly.
BATCH = 42
MISS = 0.001
CHUNK = 512
MAX_CACHED_WORDS = 500_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (BANDS * ROWS, 2), np.uint32) * np.uint32(2) + np.uint32(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingles(text: str | None, hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; a shorter text is one shingle."""
    words = (text or "").encode().translate(LOWER).split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    later, count = found ^ found >> np.uint64(31), max(len(found) - size + 1, 1)
    found = found[:count]
    for n in range(1, min(size, len(words))):
        found = found * MIX + later[n:n + count]
    found ^= found >> np.uint64(29)
    return np.unique(found * MIX)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each set, none of them empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in FACTORS], axis=1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One positive bucket number for each band of each signature."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = (keys ^ signature[:, row::ROWS]) * MIX
        keys ^= keys >> np.uint64(31)
    return (keys >> np.uint64(1)).astype(np.int64)


def described(df: DataFrame, size: int) -> DataFrame:
    """For each (id, text): set size, a digest that equal sets share, band keys and signature.

    An empty set has neither digest nor bands.
    """
    def describe(batches: Iterator[pa.RecordBatch]):
        forget()
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                sets = [shingles(text, hashes, size) for text in part.column(1).to_pylist()]
                full = [own for own in sets if len(own)]
                signature = signatures(full) if full else np.zeros((0, BANDS * ROWS), np.uint32)
                rows = iter(zip(band_keys(signature), signature.astype(np.uint8)))
                rows = [next(rows) if len(own) else (None, None) for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([blake2b(own, digest_size=16).digest() if len(own) else None for own in sets], pa.binary()),
                     pa.array([keys if keys is None else keys.tobytes() for keys, _ in rows], pa.binary()),
                     pa.array([short if short is None else short.tobytes() for _, short in rows], pa.binary())],
                    names=["id", "n", "digest", "bands", "signature"])

    return df.mapInArrow(describe, "id long, n long, digest binary, bands binary, signature binary")


@lru_cache(maxsize=1)
def least_matches() -> list[tuple[int, int]]:
    """After how many entries a pair needs how many matches to stay.

    With a uniform prior, the similarity given m of n matches has a Beta(m + 1, n - m + 1)
    distribution, whose tail is a binomial sum.
    """
    found = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < MISS:  # P(similarity >= s | m of n) = P(Binomial(n + 1, s) <= m)
            m += 1
            s = LEAST_PERCENT / 100
            tail += math.comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m)
        found.append((n, m))
    return found


def likely(signature: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows stay until the whole signature is compared."""
    left, matches, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, least in least_matches():
        matches = matches + (signature[a[left], done:n] == signature[b[left], done:n]).sum(axis=1)
        kept = matches >= least
        left, matches, done = left[kept], matches[kept], n
    return left


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``a``, ``b``, ``matches`` of the pairs that Bayesian verification keeps."""
    def keep(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                both = np.concatenate([unpacked(batch.column(n), np.uint8) for n in (2, 3)])
                a = np.arange(batch.num_rows)
                left = likely(both, a, a + batch.num_rows)
                matches = (both[left] == both[left + batch.num_rows]).sum(axis=1)
                rows = pa.array(left)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(matches)], names=["a", "b", "matches"])

    side = lambda name: classes.select(F.col("id").alias(name), F.col("signature").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(keep, "a long, b long, matches long"))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are as similar as documents to be linked."""
    if 100 * min(len(a), len(b)) < LEAST_PERCENT * max(len(a), len(b)):
        return False
    shared = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            kept = [row for row, both in enumerate(zip(batch.column(2), batch.column(3)))
                    if similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in both))]
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(check, "a long, b long"))


def shingle_sets(df: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles``, the sorted hashes of the set, for each (id, text)."""
    def hashed(batches: Iterator[pa.RecordBatch]):
        forget()
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text, hashes, size).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return df.mapInArrow(hashed, "id long, shingles binary")


def split_buckets(members: DataFrame, classes: DataFrame, component: DataFrame) -> DataFrame:
    """Likely pairs of one bucket that lie in different components, by blocks.

    A block (``bucket``, ``i``, ``j``) has one row for each document of its pairs: ``id``,
    ``component`` and ``partners``, the other ends of the pairs listed with this document.
    """
    def compare(batches: Iterator[pa.RecordBatch]):
        for group in groups(batches, 3):
            here, i, j = (group.column(n)[0].as_py() for n in range(3))
            side, ids, part, n = (group.column(k).to_numpy() for k in (3, 4, 5, 6))
            apart = np.triu(part[:, None] != part, 1)
            apart &= 100 * np.minimum(n[:, None], n) >= LEAST_PERCENT * np.maximum(n[:, None], n)
            if i != j:
                apart &= side[:, None] != side
            a, b = np.nonzero(apart)
            if not len(a):
                continue
            left = likely(unpacked(group.column(7).combine_chunks(), np.uint8), a, b)
            a, b = a[left], b[left]
            if len(a):
                bands = [np.sort(np.frombuffer(own, np.int64)) for own in group.column(8).to_pylist()]
                new = shared_first(bands, a, b, here)
                a, b = a[new], b[new]
                rows = np.unique(np.concatenate([a, b]))
                starts = np.append(np.searchsorted(a, rows), len(a)).astype(np.int32)  # a is in order
                yield pa.RecordBatch.from_arrays(
                    [*(group.column(k).combine_chunks().take(pa.array(rows)) for k in (0, 1, 2, 4, 5)),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(ids[b]))],
                    names=["bucket", "i", "j", "id", "component", "partners"])

    known = members.select("bucket", "id").join(component.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = known.groupBy("bucket").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p <> q")
    rows = known.join(mixed.select("bucket"), "bucket").join(classes.select("id", "n", "signature", "bands"), "id")
    return chunk_pairs(rows, "bucket", CHUNK).select(
        "bucket", "i", "j", "side", "id", "component", "n", "signature", "bands").mapInArrow(
            compare, "bucket long, i int, j int, id long, component long, partners array<long>")


def links_within(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the components of each block, verified on full sets.

    Every pair of a block is verified, unless links found before it already join its ends.
    """
    def check(batches: Iterator[pa.RecordBatch]):
        for group in groups(batches, 3):
            ids, part, partners = (group.column(k).to_pylist() for k in (3, 4, 5))
            full = [np.frombuffer(own, np.uint64) for own in group.column(6).to_pylist()]
            row_of, joined, found = {own: row for row, own in enumerate(ids)}, {}, []

            def whole(component: int) -> int:
                while component in joined:
                    component = joined[component]
                return component

            for a, others in enumerate(partners):
                for b in map(row_of.__getitem__, others):
                    p, q = whole(part[a]), whole(part[b])
                    if p != q and similar(full[a], full[b]):
                        joined[p] = q
                        found.append((ids[a], ids[b]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*found)], names=["a", "b"])

    return (blocks.join(sets, "id").select("bucket", "i", "j", "id", "component", "partners", "shingles")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(check, "a long, b long"))


def near_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id``, ``kept``: one row for each row of ``df``.

    Shingles have ``size`` words.  The longer they are, the fewer scattered changes leave
    two texts near duplicates.
    The component is the smallest id that links reach, and that row is kept.  Documents
    without words, and rows without an id, link with nothing and are kept.  Rows that share
    an id count as one document.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = settled(described(texts, size), "minhash-rows")
    classes = settled(rows.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")), "minhash-classes")

    def buckets(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                keys = unpacked(batch.column(1), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["bucket", "id"])

    every = classes.select("id", "bands").mapInArrow(buckets, "bucket long, id long")
    members = settled(every.join(every.groupBy("bucket").count().where("count > 1"), "bucket"), "minhash-buckets")
    # the document with the most neighbours leads its buckets
    fame = members.groupBy("id").agg(F.sum("count").alias("fame"))
    leaders = members.join(fame, "id").groupBy("bucket").agg(F.max(F.struct("fame", "id")).alias("leader"))
    pairs = members.join(leaders, "bucket").select(F.col("id").alias("a"), F.col("leader.id").alias("b")).where("a <> b").distinct()
    best = likely_pairs(pairs, classes).groupBy("a").agg(F.max(F.struct("matches", "b")).alias("best")).select("a", "best.b")
    # the same ids as in classes, with the text of one row each
    in_bucket = fame.select("id").join(rows.where("digest is not null").select("id").distinct(), "id", "left_semi")
    sets = settled(shingle_sets(texts.join(in_bucket, "id", "left_semi"), size).dropDuplicates(["id"]), "minhash-sets")
    first = settled(verified(best, sets), "minhash-links")
    blocks = settled(split_buckets(members, classes, components(first)), "minhash-blocks")
    links = first.unionAll(settled(links_within(blocks, sets), "minhash-links"))
    found = classes.select("digest", "id").join(components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return rows.select("id", "n", "digest").join(found, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's near-duplicate component at a similarity of 0.8 of two-word shingles."""
    return near_documents(read_table(spark, sf_dir, "documents"), size=2)
