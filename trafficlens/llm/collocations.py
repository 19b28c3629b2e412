"""Finds the phrases of each language whose words occur together far more than apart.

A phrase scores twice its count over the counts of its two parts, at its weakest cut.  A
phrase can't be more frequent than the phrase it begins or ends with, so the counts of short
phrases bound the score of every longer one.  The search grows phrases best first: it counts
only what continues phrases whose bound reaches a threshold, and lowers the threshold of a
language until as many phrases as asked for lie above it.  All others are then known to score
less without having been counted.

Each step reads the texts once.  Which phrases to continue is passed to the tasks as a bitmap
of fixed size; it may let more through than asked, never less.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import settled
from trafficlens.sources.tables import read_table

LONGEST = 4
TOP = 2000
LEAST_COUNT = 30
UNKNOWN = "und"
SCALE = 2_000_000

WORD, SPACE, CUT = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = CUT
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SLICE_BYTES = 4 << 20
BITMAP_BITS = 1 << 26
BUCKET_BITS = 1 << 15  # of Spark's bitmaps
FACTOR, PRIME = 65_599, 2**31 - 1


def phrase_hash(lang: Column, phrase: Column) -> Column:
    """The hash that :func:`counts_in` computes from its words' checksums."""
    words = F.split(phrase, " ")
    return F.aggregate(words, F.crc32(lang) % PRIME, lambda h, word: (h * FACTOR + F.crc32(word)) % PRIME)


def bitmap(phrases: DataFrame) -> Broadcast:
    """A bitmap of the phrases' hashes; its size doesn't depend on their number."""
    bit = phrase_hash(F.col("lang"), F.col("phrase")) % BITMAP_BITS
    buckets = phrases.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BUCKET_BITS).alias("bits"))
    bits = np.zeros((BITMAP_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for bucket, held in buckets.collect():  # 2,048 rows of 4 KB at most
        bits[bucket] = np.frombuffer(held, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def words_in(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words in lower case, with the number of their text and of their piece."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = (offsets - offsets[0])[:-1]
    kinds = KINDS[data]
    inside = np.concatenate(([False], kinds == WORD, [False]))
    begins = inside[1:-1] & ~inside[:-2]
    edges = starts[starts < len(data)]
    begins[edges] = inside[1:-1][edges]
    at = np.flatnonzero(begins)
    text = np.searchsorted(starts, at, "right") - 1
    piece = np.cumsum(kinds == CUT, dtype=np.int32)[at] + text
    # where a word begins once all that is between words is gone
    ends = np.append(np.cumsum(inside[1:-1], dtype=np.int32)[at] - 1, np.count_nonzero(inside)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside[1:-1]]])])
    return packed.dictionary_encode(), text, piece


def counts_in(texts: pa.Array, langs: pa.Array, length: int, bits: np.ndarray | None, both: bool) -> pa.RecordBatch:
    """Counts of the phrases of ``length`` words that continue a phrase of the bitmap.

    With ``both``, their first words and their last words must be in it, else one of them.
    """
    words, text, piece = words_in(texts)
    codes, names = words.indices.to_numpy(), words.dictionary
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy()[text]
    n = len(codes) - length + 1
    fits = piece[:max(n, 0)] == piece[length - 1:]
    if bits is not None and n > 0:
        sums = np.array([zlib.crc32(w) for w in names.cast(pa.binary()).to_pylist()], np.int64)[codes]
        h = np.array([zlib.crc32(x.encode()) % PRIME for x in langs.dictionary.to_pylist()], np.int64)[lang][:n + 1]
        for i in range(length - 1):
            h = (h * FACTOR + sums[i:i + n + 1]) % PRIME
        h %= BITMAP_BITS
        known = (bits[h >> 3] >> (h & 7).astype(np.uint8)) & 1 == 1
        fits &= known[:-1] & known[1:] if both else known[:-1] | known[1:]
    at = np.flatnonzero(fits)
    key = lang[at].astype(np.int64)
    for i in range(length):
        key = pd.factorize(key * len(names) + codes[at + i])[0]
    counts = np.bincount(key)
    one = np.empty(len(counts), np.int64)
    one[key] = at
    phrase = [names.take(pa.array(codes[one + i])) for i in range(length)]
    phrase = pc.binary_join_element_wise(*phrase, " ") if length > 1 else phrase[0]
    found = [langs.dictionary.take(pa.array(lang[one])), phrase, pa.array(counts, pa.int64())]
    if length == 1:  # all words of a language count for the empty phrase
        every = np.bincount(lang, minlength=len(langs.dictionary))
        found = [pa.concat_arrays(x) for x in zip(found, (langs.dictionary, pa.array([""] * len(every), pa.string()), pa.array(every, pa.int64())))]
    return pa.RecordBatch.from_arrays(found, ["lang", "phrase", "n"])


def counted(texts: DataFrame, length: int, least: int, after: DataFrame | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases that occur ``least`` times and continue ``after``."""
    shared = None if after is None else bitmap(after)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared is None else shared.value
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0, append=-1))
            for low, high in zip(cuts, cuts[1:]) if cuts[0] == 0 else zip([0, *cuts], cuts):
                part = batch.slice(low, high - low)
                yield counts_in(part["text"], part["lang"], length, bits, length == 2)

    found = texts.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return settled(found.where((F.col("n") >= least) | (F.col("phrase") == "")), f"phrases-{length}")


def score(count: Column, left: Column, right: Column) -> Column:
    """``2,000,000 * count / (left + right)``, rounded down; exact beyond 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (count, left, right)]
    scaled = wide[0] * F.lit(SCALE).cast("decimal(7,0)")
    return F.call_function("div", scaled, wide[1] + wide[2])


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Phrases with ``l``, ``r`` and ``score`` of their weakest cut; those with uncounted parts go."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.size("w").alias("size"), F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w") - F.col("k")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    weakest = F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    return cuts.groupBy("lang", "phrase", "a", "size").agg(weakest.alias("cut"), F.count("*").alias("cuts")).where("cuts = size - 1").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def promising(phrases: DataFrame, words: DataFrame, least: DataFrame) -> DataFrame:
    """Phrases that one with a score of ``least`` in their language may begin or end with."""
    split = F.split("phrase", " ")
    ends = phrases.join(least, "lang").select("lang", "phrase", "n", "least", split[0].alias("first"), F.element_at(split, -1).alias("last"))
    for end in ("first", "last"):
        ends = ends.join(words.select("lang", F.col("phrase").alias(end), F.col("n").alias(f"{end}_n")), ["lang", end])
    return ends.where(score(F.col("n"), F.col("n"), F.least("first_n", "last_n")) >= F.col("least")).select("lang", "phrase")


def survivors(found: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that no longer one accounts for by four fifths.

    One more word is enough to look at: what a longer phrase holds is as frequent at least.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))
    most = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    wide = {name: F.col(name).cast("decimal(20,0)") for name in ("most", "a")}
    return found.join(most, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * wide["most"] < 80 * wide["a"])).drop("most")


def collocations(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, best first.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  Null languages are one of
    their own, ``und``; null texts are empty; repeated rows count each time.  A phrase never
    crosses punctuation or a line end.  Equal scores are ordered by count, then by phrase.
    The result has ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its parts, the language's number of words ``n``, and ``score``.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    counts = counted(texts, 1, least_count)
    words = counts.where("phrase <> ''")
    pairs = counted(texts, 2, least_count, words)
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"))
    scores = settled(scored(pairs, words), "pair-scores")
    open_langs, results, reach = scores.select("lang").distinct(), [], 2 * top
    while True:
        # the threshold is the score of the language's pair of the rank ``reach``, or 0
        tops = scores.join(open_langs, "lang").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= reach)
        least = settled(tops.groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("least")), "thresholds")
        longer = []
        for length in range(3, LONGEST + 1):
            longer.append(counted(texts, length, least_count, promising((longer or [pairs])[-1], words, least)))
        phrases = reduce(DataFrame.unionByName, longer, pairs)
        found = scored(phrases, words.unionByName(phrases)).join(least, "lang").where("score >= least").drop("least")
        found = settled(survivors(found, reduce(DataFrame.unionByName, longer)), "collocations")
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        state = settled(least.join(enough, "lang", "left").select(
            "lang", ((F.col("least") == 0) | (F.coalesce("found", F.lit(0)) >= top)).alias("done")), "languages")
        results.append(found.join(state.where("done"), "lang").drop("done"))
        open_langs, reach = state.where("not done").select("lang"), 8 * reach
        if open_langs.isEmpty():
            break
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(counts.where("phrase = ''").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
