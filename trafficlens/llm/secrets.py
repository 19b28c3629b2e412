"""Finding credentials in text, with DataFrame functions only.

Fixed patterns find assigned passwords and tokens, cloud access keys and long hex
strings.  Beyond these, every long run of key characters is scored by two first-order
Markov models of its characters, one of random strings and one of ordinary identifiers;
a run that random strings explain far better is a secret too.  What the patterns find
labels the random samples, and all other long runs of the corpus are the ordinary ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.columns import blocks, bound, running
from trafficlens.sources.tables import read_table

#: Kind, what stands before the counted characters, those characters, and how many there
#: must be.  The order breaks ties between spans with the same start.
PATTERNS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12),
    ("access", "AKIA", "[A-Z0-9]", 14),
    ("hex", "", "[0-9a-f]", 16),
)
#: Runs that may be keys; the lookbehind and ``++`` make the search visit a character once.
RUN_KIND, RUN_HEAD, RUN_CHARACTER, RUN_LENGTH = "random", "(?<![A-Za-z0-9_+/-])", "[A-Za-z0-9_+/-]", 16
#: Log-likelihood ratio, in nats, from which a run counts as random.
LEAST_RATIO = 20.0
CODES = 128
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, rank: int, kind: str, head: str, character: str, least: int) -> Column:
    """Where ``head`` and a run of ``character`` match, leftmost first and without overlap.

    A match with a run shorter than ``least`` is left out, yet the search goes on behind
    it.  The text is cut into pieces that each run up to the end of a match, so that
    lengths add up to places, in code points.
    """
    pieces = rf"\G(?s:(.*?))({head}({character}+))"
    before, whole, run = (F.transform(F.regexp_extract_all(text, F.lit(pieces), F.lit(group)), F.length)
                          for group in (1, 2, 3))
    sizes = F.zip_with(F.zip_with(before, whole, lambda a, b: F.struct(a.alias("before"), b.alias("whole"))), run,
                       lambda a, b: F.struct(a["before"].alias("before"), a["whole"].alias("whole"), b.alias("run")))
    places = running(sizes, F.struct(*[F.lit(0).alias(name) for name in ("start", "end", "run")]), lambda at, piece: F.struct(
        (at["end"] + piece["before"]).alias("start"), (at["end"] + piece["before"] + piece["whole"]).alias("end"),
        piece["run"].alias("run")))
    found = F.transform(F.filter(places, lambda place: place["run"] >= least), lambda place: F.struct(
        place["start"].alias("start"), F.lit(rank).alias("rank"), place["end"].alias("end"), F.lit(kind).alias("kind")))
    # most texts hold none, which one plain search tells
    return F.when(text.rlike(f"{head}{character}{{{least},}}"), found).otherwise(F.array().cast(SPANS))


def pairs(run: Column) -> Column:
    """The codes of a run's adjacent characters."""
    code = lambda characters, at: F.ascii(F.get(characters, at))
    return bound(F.split(run, ""), lambda own: F.transform(
        F.sequence(F.lit(1), F.size(own) - 1), lambda i: code(own, i - 1) * CODES + code(own, i)))


def runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{RUN_HEAD}{RUN_CHARACTER}{{{RUN_LENGTH},}}+"), F.lit(0))


def train(df: DataFrame, text_col: str = "text") -> list[float]:
    """Log-likelihood ratios of character pairs, random over ordinary, by their codes.

    All texts count.  An ordinary pair that was never seen is as likely as its second
    character alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = [F.regexp_extract_all(text, F.lit(f"{head}({character}{{{least},}})"), F.lit(1))
             for _, head, character, least in PATTERNS[:1]]
    fixed = "|".join(f"{head}{character}{{{least},}}" for _, head, character, least in PATTERNS[1:])
    run = F.col("own.run")
    none = F.array().cast("array<string>")
    marked = lambda found, known: F.transform(found, lambda run: F.struct(run.alias("run"), F.lit(known).alias("known")))
    # told apart before they are listed, so that no run needs its text again
    own = bound(F.struct(runs(text).alias("runs"), F.coalesce(
        F.when(text.rlike(PATTERNS[0][1]), known[0]), none).alias("known")), lambda of: F.concat(
            marked(F.array_intersect(of["runs"], of["known"]), True), marked(F.array_except(of["runs"], of["known"]), False)))
    counted = (
        df.select(F.explode(own).alias("own"))
        .select(run.alias("run"), (F.col("own.known") | run.rlike(f"^(?:{fixed})$")).alias("random"))
        .groupBy("run", "random").count()
        .select("random", F.explode(pairs(F.col("run"))).alias("pair"))
        .groupBy("random", "pair").count().collect())
    letters = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "_+/-"]
    # one occurrence less for ordinary runs, so that no run vouches for itself
    counts = {(bool(random), pair): n if random else n - 1 for random, pair, n in counted}
    ordinary_letter = {b: 0.1 + sum(counts.get((False, a * CODES + b), 0) for a in letters) for b in letters}
    all_letters = sum(ordinary_letter.values())
    ratios = [0.0] * CODES * CODES
    for a in letters:
        random, ordinary = ({b: counts.get((kind, a * CODES + b), 0) for b in letters} for kind in (True, False))
        for b in letters:
            # half of all random strings draw from all characters alike, whatever alphabet the samples have
            as_random = (1 / len(letters) + (random[b] + 1) / (sum(random.values()) + len(letters))) / 2
            as_ordinary = (ordinary[b] + ordinary_letter[b] / all_letters) / (sum(ordinary.values()) + 1)
            ratios[a * CODES + b] = math.log(as_random / as_ordinary)
    return ratios


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All spans of a text, sorted: those of the fixed patterns, then random runs outside them.

    A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    base = F.concat(*[matches(text, rank, *pattern) for rank, pattern in enumerate(PATTERNS)])
    is_random = lambda run: F.aggregate(pairs(run), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair)) >= LEAST_RATIO
    long_runs = matches(text, len(PATTERNS), RUN_KIND, RUN_HEAD, RUN_CHARACTER, RUN_LENGTH)
    # both searches find the same runs, here with their places and there with their characters
    random = F.transform(F.filter(
        F.zip_with(long_runs, runs(text), lambda span, run: F.struct(span.alias("span"), run.alias("run"))),
        lambda found: is_random(found["run"])), lambda found: found["span"])
    more = F.when(F.exists(runs(text), is_random), random).otherwise(F.array().cast(SPANS))
    return F.array_sort(F.concat(base, more))


def without_inner(spans: Column) -> Column:
    """Sorted spans without the random runs that a fixed pattern's span overlaps; ``spans`` should be bound.

    Random runs don't overlap each other, so of the spans behind one only the next can
    overlap it; of those before it the furthest end tells.
    """
    fixed = lambda span: span["rank"] < len(PATTERNS)
    ends = running(spans, F.lit(0), lambda end, span: F.when(fixed(span), F.greatest(end, span["end"])).otherwise(end))
    outside = lambda own, span, i: (F.get(own, i) <= span["start"]) & ~F.coalesce(
        fixed(F.get(spans, i + 1)) & (F.get(spans, i + 1)["start"] < span["end"]), F.lit(False))
    return F.when(F.exists(spans, lambda span: ~fixed(span)), bound(ends, lambda own: F.filter(
        spans, lambda span, i: fixed(span) | outside(own, span, i)))).otherwise(spans)


def find_secrets(df: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """``df`` with ``secret_spans``: sorted (start, rank, end, kind), ends exclusive, in code points.

    Null texts have none, repeated rows the same each.  A column of that name is replaced.
    """
    return df.withColumn("secret_spans", bound(secret_spans(F.col(text_col), ratios), without_inner))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(*[F.lit(0).alias(name) for name in ("start", "stop", "end")], F.lit(False).alias("apart"))
    # what stands between the spans; one that begins inside another gets no mark of its own
    between = running(spans, start, lambda at, span: F.struct(
        at["end"].alias("start"), F.greatest(span["start"], at["end"]).alias("stop"),
        F.greatest(at["end"], span["end"]).alias("end"), (span["start"] >= at["end"]).alias("apart")))

    def cut(block: Column) -> Column:
        first = F.get(block, F.lit(0))["start"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["stop"] - first)
        return bound(part, lambda own: F.array_join(F.transform(block, lambda at: F.when(at["apart"], F.concat(
            F.substring(own, at["start"] - first + 1, at["stop"] - at["start"]), F.lit(mark))).otherwise("")), ""))

    kept = bound(between, lambda own: F.concat(
        F.array_join(F.transform(blocks(own), cut), ""),
        F.substring(text, F.element_at(own, -1)["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, kept).otherwise(text)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts by fixed pattern, a digest of their spans, and all spans."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")
    count = lambda rank: F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")
    fixed = F.filter(spans, lambda s: s["rank"] < len(PATTERNS))
    return find_secrets(documents, train(documents)).select(
        "doc_id", *[count(rank).alias(f"n_{pattern[0]}") for rank, pattern in enumerate(PATTERNS)],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(spans).alias("spans"))
