"""Prepares a document table for language-model training, stage by stage.

Languages are identified and texts without one go; one document of each group of near
duplicates stays; secrets are blanked out; sources are mixed to their target weights, which
repeats some documents; and the result is encoded as token ids.  Each stage is written as
Parquet to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import bpe, language, minhash, mixing, secrets
from trafficlens.llm.tables import settled
from trafficlens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills in missing languages; texts that no known language explains go.

    The rest keep the language they came with.
    """
    found = language.identify(docs, language.train(docs), further=("lang", "source", "n_chars", "text"))
    return found.where(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the row with the smallest id of each group of near duplicates.

    Every row counts as a document of its own, also where rows share an id.  Rows without
    an id are compared with nothing and stay.
    """
    rows = settled(docs.select(*COLUMNS, F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()).alias("row")),
                   "document-rows")
    found = minhash.near_documents(rows, "row").select("row", "component_id").where("row is not null")
    kept = (found.join(rows.select("row", "doc_id"), "row").groupBy("component_id")
            .agg(F.min(F.struct("doc_id", "row")).alias("least")).select("least.row"))
    return rows.join(kept, "row", "left_semi").unionByName(rows.where("row is null")).select(*COLUMNS)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by a mark; no document goes."""
    found = secrets.find_secrets(docs.select(*COLUMNS), secrets.train(docs))
    return with_text(found, secrets.redacted(F.col("text"), F.col("secret_spans")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights."""
    mixed = mixing.mix(docs, further=("text", "lang", "source", "n_chars")).where("times > 0")
    return mixed.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and their number ``n_tokens`` for every document of the mix."""
    return bpe.encode_texts(docs, bpe.vocabulary()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate documents", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
