"""Finding license notices in text, with DataFrame functions only.

Short phrases are looked up word by word.  Notices are found by an exact set-similarity
join between text blocks and license templates: a block matches a template if it holds at
least a given share of the template's distinct words.  Blocks are lines, and, since notices
wrap, runs of as many words as the template has, across line breaks.  Words are ordered by how
many documents hold them.  A block that lacks all of a template's rarest words, its
prefix, can't match, so blocks and templates are joined on prefix words only; length and
position in the order drop further pairs before the overlap is counted.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.columns import bound
from trafficlens.sources.tables import read_table

PHRASES = {
    "mit": ("mit", "license"),
    "apache": ("apache", "license"),
    "gpl": ("general", "public", "license"),
}
#: The telling sentence of each license's notice.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by": "This work is licensed under a Creative Commons Attribution",
    "gnu": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "expat": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "all-rights-reserved": "All rights reserved.",
}
LEAST_SHARE = 0.8
#: A line with more than so many times the words of a template is no block of its own; its runs are.
LONGEST_LINE = 2
#: Words of lower-cased text: letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before the text is lower-cased.
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a lower-cased text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def phrase_places(word_list: Column) -> Column:
    """(start, label) of every place where a phrase's words stand consecutively.

    ``word_list`` should be bound, since it is read at every place.
    """
    def label(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, phrase in PHRASES.items():
            here = F.get(word_list, i) == phrase[0]
            for n, word in enumerate(phrase[1:], 1):
                here = here & (F.get(word_list, i + n) == word)
            found = F.when(here, F.lit(name)).otherwise(found)
        return found

    at = F.transform(word_list, lambda _, i: F.struct(i.alias("start"), label(i).alias("label")))
    return F.filter(at, lambda place: place["label"].isNotNull())


def word_order(df: DataFrame, text_col: str, templates: dict[str, str]) -> list[str]:
    """The distinct words of all templates, those in the fewest texts of ``df`` first."""
    known = sorted({word for text in templates.values() for word in re.findall(WORD, text.lower())})
    counted = (df.select(F.explode(F.array_intersect(texts(known), words(F.lower(text_col)))).alias("word"))
               .groupBy("word").count().collect())
    seen = {row["word"]: row["count"] for row in counted}
    return sorted(known, key=lambda word: (seen.get(word, 0), word))


def texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def prefix_words(order: list[str], templates: dict[str, str],
                 share: float) -> list[tuple[str, str, int, int, list[str], int]]:
    """Each template's prefix: word, label, place, words needed, and the template's words in order and their number."""
    prefixes = []
    for label, text in templates.items():
        found = re.findall(WORD, text.lower())
        own = sorted(set(found), key=order.index)
        least = math.ceil(round(share * len(own), 9))
        prefixes += [(word, label, i, least, own, len(found)) for i, word in enumerate(own[:len(own) - least + 1])]
    return prefixes


def license_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] = TEMPLATES,
                  share: float = LEAST_SHARE, order: list[str] | None = None) -> DataFrame:
    """``id_col``, ``line`` (from 0), ``label``, ``share``: every line that matches a template.

    Lines with more than twice the words of the template are left to ``license_runs``, since
    words far apart are no notice.  Null texts match nothing; rows that share an id have
    their matches listed under it.  ``order`` is the templates' ``word_order``, if it is known already.
    """
    order = order or word_order(df, text_col, templates)
    prefixes = prefix_words(order, templates, share)
    index = df.sparkSession.createDataFrame(
        prefixes, "word string, label string, place int, least int, template array<string>, length int")
    rare = "|".join(sorted({word for word, *_ in prefixes}))
    text = F.lower(text_col)
    blocks = (
        df.where(F.col(text_col).rlike(f"(?i){rare}"))
        .select(F.col(id_col), F.posexplode(F.split(text, "\n")).alias("line", "block"))
        .where(F.col("block").rlike(rare))
        .select(id_col, "line", words(F.col("block")).alias("own"))
        # in the common order; words of no template can't overlap
        .select(id_col, "line", F.size("own").alias("n_words"), F.array_intersect(texts(order), "own").alias("held")))
    common = F.array_intersect("held", "template")
    return (
        blocks.select(id_col, "line", "n_words", "held", F.posexplode("held").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .where((F.size("held") >= F.col("least")) & (F.col("n_words") <= LONGEST_LINE * F.col("length")))
        .where(F.least(F.size("held") - F.col("at"), F.size("template") - F.col("place")) >= F.col("least"))
        # a pair that meets at several prefix words counts at the first
        .where((F.get(common, F.lit(0)) == F.col("word")) & (F.size(common) >= F.col("least")))
        .select(id_col, "line", "label", (F.size(common) / F.size("template")).alias("share")))


def license_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] = TEMPLATES,
                 share: float = LEAST_SHARE, order: list[str] | None = None) -> DataFrame:
    """``id_col``, ``word`` (from 0), ``label``, ``share``: every prefix word in a run that matches its template.

    Runs have as many words as the template and may span lines; ``share`` is that of the
    best run around the word.  Null texts match nothing; rows that share an id have their
    matches listed under it.
    """
    order = order or word_order(df, text_col, templates)
    prefixes = [(word, label, least, own, length)
                for word, label, _, least, own, length in prefix_words(order, templates, share)]
    index = df.sparkSession.createDataFrame(
        prefixes, "prefix string, label string, least int, template array<string>, length int")
    rare, most = sorted({word for word, *_ in prefixes}), max(length for *_, length in prefixes)

    def surroundings(word_list: Column) -> Column:
        places = F.filter(F.transform(word_list, lambda word, i: F.struct(word.alias("prefix"), i.alias("word"))),
                          lambda place: place["prefix"].isin(rare))
        first = lambda place: F.greatest(place["word"] - most + 1, F.lit(0))
        return F.transform(places, lambda place: F.struct(
            place["prefix"].alias("prefix"), place["word"].alias("word"), (place["word"] - first(place)).alias("at"),
            F.slice(word_list, first(place) + 1, F.lit(2 * most - 1)).alias("around")))

    held = lambda block: F.size(F.array_intersect(block, "template"))
    best = F.array_max(F.transform(F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), "at"),
                                   lambda start: held(F.slice("around", start + 1, F.col("length")))))
    return (
        df.where(F.col(text_col).rlike(f"(?i){'|'.join(rare)}"))
        .select(F.col(id_col), F.explode(bound(words(F.lower(text_col)), surroundings)).alias("place"))
        .select(id_col, "place.*").join(F.broadcast(index), "prefix")
        .where((held("around") >= F.col("least")) & (best >= F.col("least")))
        .select(id_col, "word", "label", (best / F.size("template")).alias("share")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's license phrases by word place, and all its license labels.

    ``score`` is the largest share of a template that one line or run of words holds, and 1
    where a phrase stands.  Rows are told apart by id and text, so each has its own labels.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", text.alias("text"), F.struct(F.xxhash64("doc_id", text), F.hash(text, "doc_id")).alias("key"))
    order = word_order(documents, "text", TEMPLATES)
    matches = [find(documents, "key", order=order).select("key", "label", "share") for find in (license_lines, license_runs)]
    notices = matches[0].unionAll(matches[1]).groupBy("key").agg(
        F.collect_set("label").alias("notices"), F.max("share").alias("share"))
    # only texts with the word need their list of words; the others' words are counted
    listed = F.when(F.col("text").rlike("(?i)license"), words(F.lower("text"))).otherwise(F.array().cast("array<string>"))
    found = documents.select(
        "doc_id", "key", F.regexp_count("text", F.lit(ANY_WORD)).cast("long").alias("n_words"),
        bound(listed, phrase_places).alias("places")).join(notices, "key", "left")
    phrases = F.array_distinct(F.col("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(phrases), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases, F.coalesce("notices", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
