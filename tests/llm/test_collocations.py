"""Phrases of small texts made up here, against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest

from trafficlens.llm import collocations as C

SCHEMA = "text string, lang string, phrase string"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, top, least):
    counts, totals = Counter(), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {}
    longer = [(p, a) for p, a in counts.items() if a >= least]
    inner = Counter()
    for (lang, *words), a in longer:
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i:i + n])
                inner[part] = max(inner[part], a)
    for phrase, a in longer:
        lang, *words = phrase
        if len(words) > 1 and 100 * inner[phrase] < 80 * a:
            cuts = [(2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words))
                    for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang in sorted(found) for i, (score, a, phrase, l, r) in enumerate(sorted(found[lang])[:top])]


def made_up(seed, size=400):
    rng = random.Random(seed)
    words = [f"{c}{i}" for i in range(12) for c in ("É", "b", "Zz", "中")]
    fixed = [" ".join(rng.choices(words, k=rng.randrange(2, 6))) for _ in range(25)]
    rows = []
    for _ in range(size):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words[:1 + int(rng.paretovariate(0.6)) % 48]) for _ in range(30)]
        text = "".join(part + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for part in parts)
        rows.append((text, rng.choice(["de", "de", "fr", None]), "a column of the same name"))
    return rows + [(None, "de", ""), ("", "xx", ""), ("...", "xx", ""), ("w" * 100_000, "de", "")] + rows[:1] * 40


@pytest.mark.parametrize("top, least", [(5, 3), (60, 5), (5000, 8)])
def test_phrases_equal_plain_counting(spark, monkeypatch, top, least):
    monkeypatch.setattr(C, "SLICE_BYTES", 1 << 14)
    rows = made_up(top)
    got = C.collocations(spark.createDataFrame(rows, SCHEMA), top, least).orderBy("lang", "rank").collect()
    assert [tuple(row) for row in got] == expected(rows, top, least)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000_001
    df = spark.createDataFrame([(big, big, big - 2)], "a bigint, l bigint, r bigint")
    assert df.select(C.score(df.a, df.l, df.r)).first()[0] == 2_000_000 * big // (2 * big - 2)


def test_no_texts_have_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
