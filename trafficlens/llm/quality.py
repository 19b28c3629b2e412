"""Rule-based quality filter with DataFrame functions only.

Two rules look at a document alone: too few words, or too many words in repeated
three-word windows.  The third compares documents: a line that many different texts of
one host share is boilerplate, which can be removed, and a document that is left with too
little without such lines is depleted.  Lines are compared by hashes of their normalised text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.columns import bound
from trafficlens.llm.tables import settled
from trafficlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: A line in more than this share of a host's different texts is boilerplate.
MOST_TEXTS = 0.1
#: Fewer texts than this show no habit of a host.
LEAST_TEXTS = 3
#: Share of a document's words that must be left without boilerplate lines.
LEAST_LEFT = 0.3


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows are sorted by hash, then place, so equal windows are neighbours; the words
    themselves decide whether neighbours are equal.  ``word_list`` should be bound.
    """
    word = lambda i: F.get(word_list, i.cast("int"))
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(word_list) - 3),
        lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("hash"), i.alias("place"))))

    def equal(a: Column, b: Column) -> Column:
        same = a["hash"] == b["hash"]
        for n in range(3):
            same = same & (word(a["place"] + n) == word(b["place"] + n))
        return F.coalesce(same, F.lit(False))

    def covered(found: Column) -> Column:
        twice = F.filter(found, lambda own, i: equal(own, F.get(found, i - 1)) | equal(own, F.get(found, i + 1)))
        places = F.sort_array(F.transform(twice, lambda own: own["place"].cast("long")))
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda at, place: F.struct(
            (place + 3).alias("end"), (at["n"] + place + 3 - F.greatest(at["end"], place)).alias("n")), lambda at: at["n"])

    return F.when(F.size(word_list) >= 4, bound(windows, covered)).otherwise(F.lit(0).cast("long"))


def line_hash(line: Column) -> Column:
    """The same for lines that differ in case, digits or white space only."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "))


def measured(df: DataFrame, id_col: str, text_col: str, host_col: str, with_text: bool) -> DataFrame:
    """Each row's counts and its lines with a word: hash and number of words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\\n"), lambda line: line.rlike(WORD))
    return df.select(
        F.monotonically_increasing_id().alias("row"), *([F.col(text_col).alias("text")] if with_text else []),
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        bound(lines, lambda own: F.struct(
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            F.transform(own, lambda line: F.struct(
                line_hash(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("n"))).alias("lines"))).alias("of_lines"),
    ).select("row", *(["text"] if with_text else []), "id", "host", "text_hash", "n_symbols", "of_words.*", "of_lines.*")


def shared_lines(lines: DataFrame, texts: DataFrame, most_texts: float) -> DataFrame:
    """``line``: those in more than the share ``most_texts`` of their host's different texts.

    ``lines`` has ``host``, ``line`` (a hash that includes the host) and ``text_hash``;
    ``texts`` has ``host`` and ``text_hash`` of every row.
    """
    held = (lines.groupBy("host", "line", "text_hash").agg(F.lit(1).alias("one"))
            .groupBy("host", "line").agg(F.count("*").alias("held")).where(F.col("held") >= LEAST_TEXTS))
    sizes = texts.distinct().groupBy("host").agg(F.count("*").alias("texts"))
    return held.join(sizes, "host").where(F.col("held") > most_texts * F.col("texts")).select("line")


def quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
            most_texts: float = MOST_TEXTS, least_left: float = LEAST_LEFT, cleaned: bool = False) -> DataFrame:
    """One row for each row of ``df`` with its counts, rule results and ``kept``.

    ``n_boilerplate`` is the number of words in lines that more than the share
    ``most_texts`` of the host's different texts hold, and at least three of them; copies of
    a text count once, and rows without a host make up a host of their own.  With
    ``cleaned``, a column of that name has the text without these lines.  A null text has no
    words, which fails the first rule, and stays null.
    """
    rows = settled(measured(df, id_col, text_col, host_col, cleaned), "quality-lines").withColumn(
        "host", F.xxhash64(F.coalesce("host", F.lit("\0"))))
    lines = rows.select("row", "host", "text_hash", F.explode("lines").alias("own")).select(
        "row", "host", F.xxhash64("host", "own.hash").alias("line"), "text_hash", "own.n", "own.hash")
    found = [F.sum("n").alias("n_boilerplate"), *([F.collect_set("hash").alias("out")] if cleaned else [])]
    boilerplate = (lines.join(shared_lines(lines, rows.select("host", "text_hash"), most_texts), "line")
                   .groupBy("row").agg(*found))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = (
        rows.drop("lines", "text_hash", "host").join(boilerplate, "row", "left").drop("row")
        .withColumn("n_boilerplate", F.coalesce("n_boilerplate", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("depleted", F.col("n_words") - F.col("n_boilerplate") < least_left * F.col("n_words"))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted")))
    if cleaned:
        left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~(
            line.rlike(WORD) & F.array_contains("out", line_hash(line)))), "\n")
        judged = judged.withColumn("cleaned", F.when(F.col("out").isNull(), F.col("text")).otherwise(left)).drop("text", "out")
    return judged.withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept; its source is its host."""
    return quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_boilerplate", "depleted")
