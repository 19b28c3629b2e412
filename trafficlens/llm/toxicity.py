"""Toxicity scores from a string-kernel support vector machine.

Two words are alike if they share three-letter subsequences, gaps allowed and weighed
down, so inserted characters and varied endings do little.  Kernel values against a few
landmark words (the Nyström method) make a linear machine out of the kernel one, and that
in turn folds into one weight per subsequence.

Texts carry the labels, yet one word can make a text toxic.  So every word of a clean text
is a clean sample, while of a toxic text the words that look worst so far stand for its
label; training repeats until these are settled.  A text's score comes from its worst word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.tables import read_table

#: Most labelled texts of either class that the machine is fitted on, chosen by hash.
MAX_TOXIC, MAX_CLEAN = 3_000, 5_000
LANDMARKS = 256
MAX_CLEAN_WORDS = 30_000
ROUNDS = 5
DECAY = 0.7
#: A subsequence spans at most so many letters, first and last included.
SPAN = 6
SYMBOLS = 64
#: Longer runs of letters, as in scripts without spaces, are scored in slices that overlap by half.
MAX_WORD, SLICE = 48, 24
MAX_CACHED_WORDS = 400_000
THRESHOLD = 0.3
#: Digits and signs that stand for letters inside words.
LOOKALIKES = str.maketrans("013457@", "oieasta")
SPELLED = regex.compile(r"(?<!\S)(?:\p{L}\s){2,}\p{L}(?!\S)")
NOT_LETTERS = regex.compile(r"[^\p{L}]+")


def tokens(text: str | None) -> list[str]:
    """Lower-cased words; letters spelled out one by one make a word."""
    text = (text or "").lower()
    return SPELLED.sub(lambda m: "".join(m[0].split()), text).split()


def forms(token: str) -> list[str]:
    """What a token may spell: all its letters together, and the words between its other signs."""
    if token.isalpha():
        found = [token]
    else:
        parts = [part for part in NOT_LETTERS.split(token.translate(LOOKALIKES) if NOT_LETTERS.sub("", token) else "") if part]
        found = ["".join(parts), *(part for part in parts if len(part) > 2)] if parts else []
    return list(dict.fromkeys(
        piece for word in found for piece in (
            [word] if len(word) <= MAX_WORD else [word[i:i + SLICE] for i in range(0, len(word) - SLICE // 2, SLICE // 2)])))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and weight, each pair once, with weights of unit length per word.

    Marks before the first and after the last letter tie subsequences to a word's ends.
    """
    points = np.frombuffer("".join(["`" + word + "{" for word in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where((points >= 96) & (points < 124), points - 96, 28 + points % 36)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    keys, weights = [], []
    for last in range(2, SPAN):
        same = np.flatnonzero(owner[:-last] == owner[last:]) if len(owner) > last else np.empty(0, np.int64)
        for middle in range(1, last):
            found = (codes[same] * SYMBOLS + codes[same + middle]) * SYMBOLS + codes[same + last]
            keys.append(owner[same] * SYMBOLS**3 + found)
            weights.append(np.full(len(same), DECAY ** (last - 2), np.float32))
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(at, np.concatenate(weights), minlength=len(key))
    owner, found = key // SYMBOLS**3, key % SYMBOLS**3
    norm = np.sqrt(np.bincount(owner, weight**2, minlength=len(words)))
    return owner, found, weight / norm[owner]


def word_margins(words: list[str], weights: np.ndarray) -> np.ndarray:
    out = [np.empty(0)]
    for i in range(0, len(words), 20_000):
        part = words[i:i + 20_000]
        owner, found, weight = subsequences(part)
        out.append(np.bincount(owner, weight * weights[found], minlength=len(part)))
    return np.concatenate(out)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised subsequence kernel of every word with every landmark."""
    owner, found, weight = subsequences(landmarks)
    known, at = np.unique(found, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    table[at, owner] = weight
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for i in range(0, len(words), 2_000):
        owner, found, weight = subsequences(words[i:i + 2_000])
        place = np.minimum(np.searchsorted(known, found), len(known) - 1)
        hit = known[place] == found
        owner, place, weight = owner[hit], place[hit], weight[hit]
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[i + owner[first]] = np.add.reduceat(table[place] * weight[:, None].astype(np.float32), first, axis=0)
    return out


def fit_machine(good: dict[str, int], bad: dict[str, int], landmarks: list[str], cost: float = 2.0) -> np.ndarray:
    """Weights of all subsequences from a linear machine with squared hinge loss on Nyström features.

    Words come with the number of texts they stand for.
    """
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = np.hstack([kernel([*bad, *good], landmarks) @ root, np.ones((len(bad) + len(good), 1))])
    y = np.r_[np.ones(len(bad)), -np.ones(len(good))]
    weight = np.array([*bad.values(), *good.values()], float)
    weight[:len(bad)] *= weight[len(bad):].sum() / weight[:len(bad)].sum() / 4
    weight *= cost
    w = np.zeros(x.shape[1])
    for _ in range(12):  # Newton steps on the samples inside the margin
        inside = y * (x @ w) < 1
        xi = x[inside] * weight[inside, None]
        new = np.linalg.solve(np.eye(len(w)) + xi.T @ x[inside], xi.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    owner, found, share = subsequences(landmarks)
    return np.bincount(found, share * (root @ w[:-1])[owner], minlength=SYMBOLS**3)


@dataclass
class ToxicityModel:
    """A weight per subsequence, and the slope and offset that turn a text's worst margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def fit(texts: list[str], toxic: list[bool], class_weight: tuple[float, float] = (1.0, 1.0), seed: int = 0) -> ToxicityModel:
    """A model of labelled texts; every fourth text is kept for the probabilities.

    ``class_weight`` says how many texts a clean and a toxic one stand for.
    """
    rng = np.random.default_rng(seed)
    one: dict[str, str] = {}  # equal words of all texts share their memory
    bags = [{one.setdefault(word, word) for token in set(tokens(text)) for word in forms(token) if len(word) > 1} for text in texts]
    alike: dict[tuple, list[int]] = {}  # near copies share their least hashes, and count once
    for i, bag in enumerate(bags):
        others = alike.setdefault((toxic[i], *sorted(crc32(word.encode()) for word in bag)[:2]), [])
        if not any(len(bag & bags[j]) >= 0.8 * len(bag | bags[j]) for j in others):
            others.append(i)
    learn = sorted(i for own in alike.values() for i in own if i % 4)
    clean = Counter(word for i in learn if not toxic[i] for word in bags[i])
    rate = sum(toxic[i] for i in learn) / max(len(learn), 1)
    quoted = {word: n for word, n in Counter(word for i in learn if toxic[i] for word in bags[i]).items() if word in clean}
    for word, n in quoted.items():
        if insulting(n, clean[word], rate, len(quoted)):
            del clean[word]
    suspects = [own for i in learn if toxic[i] and (own := sorted(bags[i] - clean.keys()))]
    base = sum(toxic) * class_weight[1] / max(sum(toxic) * class_weight[1] + (len(toxic) - sum(toxic)) * class_weight[0], 1)
    if not suspects or not clean:
        rate = min(max(base, 0.01), 0.99)
        return ToxicityModel(np.zeros(SYMBOLS**3), 0.0, float(np.log(rate / (1 - rate))))
    pool = list(clean)
    good = [word for word, _ in clean.most_common(MAX_CLEAN_WORDS // 3)]
    good = list(dict.fromkeys([*good, *(pool[i] for i in rng.permutation(len(pool))[:MAX_CLEAN_WORDS])]))
    seen = Counter(word for own in suspects for word in own)
    # in so many toxic texts and no clean one by chance: less than once in e**7
    chance = sum(map(len, suspects)) / (sum(map(len, suspects)) + sum(clean.values()))
    chance = max(chance, len(suspects) / len(learn))
    sure = {word: n for word, n in seen.items() if -n * np.log(chance) > 7}
    # subsequences that suspects have more often than clean words give the first ranking
    flat = list(seen)
    of_bad, of_good = (np.bincount(found, weight, minlength=SYMBOLS**3) for _, found, weight in
                       (subsequences([flat[i] for i in rng.permutation(len(flat))[:MAX_CLEAN_WORDS]]), subsequences(good)))
    weights = np.log((of_bad / of_bad.sum() + 1e-6) / (of_good / of_good.sum() + 1e-6))
    for _ in range(ROUNDS):
        margin = dict(zip(flat, word_margins(flat, weights)))
        worst = [max(own, key=lambda word: (margin[word] + 0.2 * np.log(seen[word]), word)) for own in suspects]
        bad = dict((Counter(worst) | Counter(sure)).most_common())
        hard = word_margins(pool, weights).argsort()[-MAX_CLEAN_WORDS // 6:]
        negatives = {word: min(clean[word], 20) for word in [*good, *(pool[i] for i in hard)]}
        landmarks = [*list(bad)[:LANDMARKS // 2], *(pool[i] for i in hard[-LANDMARKS // 4:]), *good[:LANDMARKS // 4]]
        weights = fit_machine(negatives, bad, list(dict.fromkeys(landmarks)))
    rest = [i for i in range(0, len(texts), 4)]
    worst = np.array([word_margins(sorted(bags[i]), weights).max(initial=-1.0) for i in rest])
    slope, offset = probabilities(worst, np.array([toxic[i] for i in rest], float),
                                  np.array([class_weight[toxic[i]] for i in rest]))
    return ToxicityModel(weights, slope, offset)


def insulting(toxic: int, clean: int, rate: float, words: int) -> bool:
    """Whether a word of so many toxic and clean texts is an insult that some clean texts quote.

    At least three in four of its texts are toxic, which chance does to one of as many
    ``words`` less than once in e**7.
    """
    n = toxic + clean
    return toxic >= 3 * clean and toxic * np.log(toxic / n / rate) + clean * np.log(clean / n / (1 - rate)) > 7 + np.log(words)


def probabilities(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression."""
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 0.05 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), slope).clip(-5, 5)
    return float(max(w[0], 0.0)), float(w[1])


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """A model fitted on at most about ``MAX_TOXIC`` and ``MAX_CLEAN`` labelled texts."""
    labels = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    share = [min(1.0, most / max(sizes.get(label, 0), 1)) for label, most in enumerate((MAX_CLEAN, MAX_TOXIC))]
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(draw < F.when(F.col("label") == 1, share[1]).otherwise(share[0]))
    rows = df.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "label", id_col).toArrow()
    rows = sorted(zip(rows.column(2).to_pylist(), rows.column(0).to_pylist(), rows.column(1).to_pylist()),
                  key=lambda row: (row[0], row[1] or "", row[2]))
    return fit([text for _, text, _ in rows], [bool(label) for *_, label in rows], (1 / share[0], 1 / share[1]))


def toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``worst``, the word behind it: one row for each row of ``df``.

    Whole texts count.  Texts without letters get the score of a text with no likeness to
    an insult, and a null ``worst``.
    """
    weights = model.weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]):
        margins: dict[str, float] = {}
        for batch in batches:
            bags = [set(tokens(text)) for text in batch.column(1).to_pylist()]
            if len(margins) > MAX_CACHED_WORDS:
                margins = {}
            new = list(set().union(*bags).difference(margins))
            # many tokens differ in punctuation only
            spelled = [forms(token) for token in new]
            words, at = np.unique(np.array([word for own in spelled for word in own], object), return_inverse=True)
            margin = iter(word_margins(words.tolist(), weights)[at].tolist())
            margins.update((token, max((next(margin) for _ in own), default=-np.inf)) for token, own in zip(new, spelled))
            worst = [max((token for token in bag if margins[token] > -np.inf), key=lambda token: (margins[token], token),
                         default=None) for bag in bags]
            top = np.array([-1.0 if token is None else margins[token] for token in worst])
            chance = 1 / (1 + np.exp(-np.clip(model.slope * top + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance), pa.array(worst, pa.string())],
                                             names=[id_col, "score", "worst"])

    source = df.select(id_col, text_col)
    return source.mapInArrow(score, f"`{id_col}` {source.schema[0].dataType.simpleString()}, score double, worst string")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels of the documents that aren't held out."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents.where(~held_out), read_table(spark, sf_dir, "labels"))
    return toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst")
