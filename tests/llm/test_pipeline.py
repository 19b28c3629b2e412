"""Stages of the document pipeline on small tables made up here."""

import gc
import weakref
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import bpe, language, minhash
from trafficlens.llm.tables import settled

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text)) for i, text, source in rows], DOCS)


def words(name, n=40):
    return " ".join(f"{name}{k}" for k in range(n))


def test_one_row_of_each_group_stays_and_rows_without_an_id_stay(spark):
    rows = [(7, words("a"), "s")] * 5 + [(3, words("a"), "s"), (4, words("b"), "s"), (4, words("c"), "s"),
                                        (None, words("d"), "s"), (None, words("e"), "s")]
    found = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "").collect()
    assert Counter((row["doc_id"], row["text"]) for row in found) == Counter(
        [(3, words("a")), (4, words("b")), (4, words("c")), (None, words("d")), (None, words("e"))])


def test_texts_that_differ_in_scattered_words_both_stay(spark):
    """Of 100 words 5 differ: similarity 0.82 by two-word shingles, 0.59 by five-word ones."""
    one = words("a", 100).split()
    other = ["new" if n % 20 == 10 else word for n, word in enumerate(one)]
    found = corpus_pipeline.drop_near_duplicates(spark, table(spark, [(1, " ".join(one), "s"), (2, " ".join(other), "s")]), "")
    assert sorted(row["doc_id"] for row in found.collect()) == [1, 2]


def test_mix_repeats_each_row_by_its_own_times(spark):
    """One source, 1.5 times its words: repeated rows and rows without an id count once each."""
    rows = [(1, words("a", 10), "s")] * 20 + [(None, words(f"n{k}", 10), "s") for k in range(20)]
    found = Counter(row["text"] for row in corpus_pipeline.mix_sources(spark, table(spark, rows), "").collect())
    assert sum(found.values()) == 60
    assert 20 <= found[words("a", 10)] <= 40
    assert all(1 <= found[words(f"n{k}", 10)] <= 2 for k in range(20))


def test_tasks_of_other_stages_drop_the_encoder_tables(spark, monkeypatch):
    docs, tasks = table(spark, [(1, words("a"), "s")]), []
    plain = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, *rest: tasks.append(task) or plain(self, task, *rest))
    texts = docs.select("doc_id", "text")
    minhash.described(texts, 5)
    minhash.shingle_sets(texts, 5)
    language.word_counts(docs, "text", "lang")
    language.identify(docs, None)
    assert len(tasks) == 4
    ranks = frozenset({bytes((k,)): k for k in range(256)}.items())
    for task in tasks:
        tables = weakref.ref(bpe.pieces_of(ranks))
        assert bpe.pieces_of(ranks) is tables()
        list(task(iter(())))
        gc.collect()
        assert tables() is None


def test_stored_texts_come_in_small_row_groups(spark):
    """A task holds a row group in memory; these texts can't be compressed and take about 20 MB."""
    texts = spark.range(0, 5000, 1, 1).select(F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(64)), lambda k: F.sha2(F.concat_ws(" ", "id", k), 256)), "").alias("text"))
    path = settled(texts, "texts").inputFiles()[0].removeprefix("file://")
    stored = pq.ParquetFile(path).metadata
    assert stored.num_rows == 5000
    assert max(stored.row_group(k).total_byte_size for k in range(stored.num_row_groups)) < 8 << 20
