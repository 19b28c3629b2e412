"""Language identification with character language models.

One interpolated Kneser-Ney model of four letters is learned for each language from
labelled texts.  Words stand alone in it: a word's letters are scored between a start
and an end mark, so a text's cross-entropy is a sum over its words.  Training therefore
counts words over all labelled texts, and n-grams over the distinct words only.

The models of all languages share one table per order: sorted n-gram hashes beside a
column of log-probabilities for each language.  A lookup is a binary search; an n-gram
that no language has seen falls back to the next lower order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from trafficlens.llm.tables import settled
from trafficlens.llm.worker import forget
from trafficlens.sources.tables import read_table

#: Letters are folded to 16 bits, so that up to four of them make one 64-bit hash.
ORDER = 4
DISCOUNT = 0.75
#: Of each language's n-grams, about so many are kept, the most frequent first.  All texts
#: count; the bound is on what every task loads.
MAX_GRAMS = 400_000
MAX_CACHED_WORDS = 400_000
#: Longer runs of letters, as in scripts without spaces, are scored in slices.
MAX_WORD = 40
START, END = "\x02", "\x03"
UNKNOWN = "und"
WORDS = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    found = WORDS.findall(text.lower()) if text else []
    if any(len(word) > MAX_WORD for word in found):
        found = [word[i:i + MAX_WORD] for word in found for i in range(0, len(word), MAX_WORD)]
    return found


def gram_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the four letters up to each letter, and where each word starts.

    The start mark fills up short histories; it is also each word's first letter.
    """
    text = "".join([START + word + END for word in words])
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    hashes = letters.copy()
    for n in range(1, ORDER):
        back = np.full(len(letters), ord(START), np.uint64)
        back[n:] = np.where(place[n:] >= n, letters[:-n], back[n:])
        hashes |= back << np.uint64(16 * n)
    return hashes, starts


def ending(hashes: np.ndarray, order: int) -> np.ndarray:
    return hashes & np.uint64((1 << 16 * order) - 1)


def word_counts(df: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``word``, ``n`` over all texts that have a language."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]):
        forget()
        seen: dict[str, Counter] = {}

        def flushed():
            for lang, words in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words)), pa.array(list(words)), pa.array(list(words.values()))], schema=schema)
            seen.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, seen.values())) > MAX_CACHED_WORDS:
                yield from flushed()
        yield from flushed()

    labelled = df.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
    counted = labelled.mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n``: the four-letter hashes of counted words."""
    def grams(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            counts = batch.column(2).to_numpy()
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                hashes, starts = gram_hashes(batch.column(1).take(pa.array(own)).to_pylist())
                lengths = np.diff([*starts, len(hashes)])
                scored = np.ones(len(hashes), bool)
                scored[starts] = False
                found, at = np.unique(hashes[scored], return_inverse=True)
                n = np.bincount(at, np.repeat(counts[own], lengths)[scored]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])

    return (words.select("lang", "word", "n").mapInArrow(grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def frequent(grams: DataFrame, most: int = MAX_GRAMS) -> DataFrame:
    """``grams`` without the rarest ones of languages that have more than ``most``.

    The least count kept is a power of two, found from the number of n-grams at each.
    """
    level = F.floor(F.log2("n")).cast("int")
    sizes: dict[str, dict[int, int]] = {}
    for lang, at, n in grams.groupBy("lang", level.alias("level")).count().collect():
        sizes.setdefault(lang, {})[at] = n
    least = {lang: min([at for at in own if sum(n for k, n in own.items() if k >= at) <= most], default=max(own))
             for lang, own in sizes.items()}
    cut = {lang: at for lang, at in least.items() if at > 0}
    if not cut:
        return grams
    limit = F.create_map(*[F.lit(x) for pair in cut.items() for x in pair])
    return grams.where(level >= F.coalesce(limit[F.col("lang")], F.lit(0)))


@dataclass
class LanguageModels:
    """Per order from 1: sorted hashes with [hash, language] log-probabilities, and sorted
    histories with the log-weight that each language gives to the next lower order."""

    langs: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    #: Mean and deviation of the cross-entropy per letter of each language's own words.
    usual: np.ndarray

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word, with its end, in every language."""
        hashes, starts = gram_hashes(words)
        scores = np.zeros((len(hashes), len(self.langs)), np.float32)
        left = np.ones(len(hashes), bool)
        left[starts] = False
        left = np.flatnonzero(left)
        for order in range(ORDER, 0, -1):
            hit, values = looked_up(self.tables[order - 1], ending(hashes[left], order))
            scores[left[hit]] += values
            left = left[~hit]
            if order > 1:
                known, weights = looked_up(self.backoff[order - 1], ending(hashes[left - 1], order - 1))
                scores[left[known]] += weights
        scores[left] += self.unseen
        return np.add.reduceat(scores, starts, axis=0)


def looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    hit = table[0][at] == keys
    return hit, table[1][at[hit]]


def kneser_ney(langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney models from the n-gram counts of all languages.

    The highest order uses counts; a lower order counts in how many distinct n-grams of
    the order above an n-gram ends.
    """
    levels, counts, code = {}, n.astype(np.float64), gram
    for order in range(ORDER, 0, -1):
        levels[order] = (lang, code, counts)
        pair = np.stack([lang.astype(np.uint64), ending(code, order - 1)])
        kept, counts = np.unique(pair, axis=1, return_counts=True)
        lang, code, counts = kept[0].astype(np.int64), kept[1], counts.astype(np.float64)
    letters = max(len(np.unique(levels[1][1])), 1)
    lower = (np.zeros(1, np.uint64), np.full((1, len(langs)), 1 / (letters + 1)))
    tables, backoff = [], []
    for order in range(1, ORDER + 1):
        lang, code, counts = levels[order]
        keys, at = np.unique(code, return_inverse=True)
        histories, of = np.unique(code >> np.uint64(16), return_inverse=True)
        total, kinds = (np.zeros((len(histories), len(langs))) for _ in range(2))
        np.add.at(total, (of, lang), counts)
        np.add.at(kinds, (of, lang), 1)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.zeros((len(keys), len(langs)))
        own[at, lang] = (counts - DISCOUNT) / total[of, lang]
        history = np.searchsorted(histories, keys >> np.uint64(16))
        below = lower[1][np.searchsorted(lower[0], ending(keys, order - 1))]
        chance = own + weight[history] * below
        lower = (keys, chance)
        tables.append((keys, np.log(chance).astype(np.float32)))
        backoff.append((histories, np.log(weight).astype(np.float32)))
    return LanguageModels(langs, tables, backoff, float(-np.log(letters + 1)), np.zeros((len(langs), 2)))


def train(df: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Models of every language in ``lang_col``; None if no text has both language and letters."""
    words = settled(word_counts(df, text_col, lang_col), "language-words")
    table = frequent(settled(gram_counts(words), "language-grams")).toArrow()
    if not table.num_rows:
        return None
    langs, lang = np.unique(np.array(table.column("lang").to_pylist()), return_inverse=True)
    models = kneser_ney(langs.tolist(), lang, table.column("gram").to_numpy().view(np.uint64),
                        table.column("n").to_numpy())
    known = {name: i for i, name in enumerate(models.langs)}

    def entropies(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            names, own = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if own:
                lengths = np.fromiter(map(len, own), float, len(own)) + 1
                nats = -models.score(own)[np.arange(len(own)), [known[name] for name in names]] / lengths
                weight = batch.column(2).to_numpy() * lengths
                yield pa.RecordBatch.from_pydict({"lang": names, "w": weight, "x": weight * nats, "xx": weight * nats**2})

    sums = (words.select("lang", "word", "n").mapInArrow(entropies, "lang string, w double, x double, xx double")
            .groupBy("lang").agg(F.sum("w"), F.sum("x"), F.sum("xx")).collect())
    for name, w, x, xx in sums:
        models.usual[known[name]] = x / w, max(xx / w - (x / w) ** 2, 0) ** 0.5
    return models


def identify(df: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text",
             further: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score``, ``entropy``, ``rejected`` and the columns named in ``further``.

    One row for each row of ``df``.

    The prediction is the language with the lowest cross-entropy per letter over the whole
    text; ties go to the first by name.  ``score`` is its share of the probability, with
    the evidence of n words counted as that of sqrt(n).  ``rejected`` marks texts whose
    entropy is far from what the language's own words have, less far the more words there
    are.  Null texts and texts without letters are ``und``, with score 0, and rejected.
    """
    def predict(batches: Iterator[pa.RecordBatch]):
        forget()
        numbers: dict[str, int] = {}
        scores = np.zeros((0, len(models.langs) if models else 1), np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [words_of(text) for text in part.column(1).to_pylist()] if models else [[]] * part.num_rows
                flat = [word for words in found for word in words]
                if len(numbers) > MAX_CACHED_WORDS:
                    numbers, scores = {}, scores[:0]
                new = list(set(flat).difference(numbers))
                if new:
                    numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
                    scores = np.concatenate([scores, models.score(new)])
                ids = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
                yield answers(part, found, ids, scores)

    def answers(part, found, ids, scores):
        n = np.fromiter(map(len, found), np.int64, len(found))
        some = np.flatnonzero(n)
        pred, sure, nats = (np.zeros(len(n), t) for t in (np.int64, float, float))
        odd = np.ones(len(n), bool)
        if len(some):
            total = np.add.reduceat(scores[ids], (np.cumsum(n) - n)[some], axis=0, dtype=np.float64)
            letters = np.array([sum(map(len, found[i])) + len(found[i]) for i in some])
            pred[some] = best = total.argmax(1)
            share = np.exp((total - total.max(1, keepdims=True)) / np.sqrt(n[some])[:, None])
            sure[some] = 1 / share.sum(1)
            nats[some] = -total.max(1) / letters
            mean, deviation = models.usual[best].T
            odd[some] = nats[some] > mean + deviation * (4 + 6 / np.sqrt(n[some]))
        names = [models.langs[k] if m else UNKNOWN for k, m in zip(pred, n)]
        return pa.RecordBatch.from_arrays(
            [*(part.column(i) for i in kept), pa.array(names, pa.string()), pa.array(sure), pa.array(nats), pa.array(odd)],
            names=[field.name for field in schema])

    source = df.select(id_col, text_col, *[name for name in further if name not in (id_col, text_col)])
    kept = [0, *(source.columns.index(name) for name in further)]
    schema = StructType([source.schema[i] for i in kept])
    for name, kind in (("lang_pred", StringType()), ("score", DoubleType()), ("entropy", DoubleType()), ("rejected", BooleanType())):
        schema = schema.add(name, kind)
    return source.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of all ids, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    documents = read_table(spark, sf_dir, "documents")
    models = train(documents.where(~held_out()))
    return identify(documents, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
