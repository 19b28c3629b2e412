"""Conversation repair on turns made up here, against a search that keeps whole edit strings."""

import hashlib
import random
import re

import pytest

from trafficlens.llm import conversations as C

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"
GOOD = re.compile(r"(s?(ua)+)?\Z")


def expected(rows):
    """The report of one conversation's ``(turn, role, text)``, by plain dynamic programming."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "none")
        seen.add((role, text))
    best = {"": (0, "", ())}  # by what the kept turns end with

    def offer(found, kept, way):
        if re.match(r"s?(ua)*u?\Z", kept):
            key = "ua" if kept.endswith("a") else kept[-1:]
            found[key] = min(found.get(key, way), way)

    def inserted(found):
        for _ in range(2):
            for kept, (cost, audit, out) in list(found.items()):
                for role in ("user", "assistant"):
                    offer(found, kept + role[0], (cost + 5, audit + "I", (*out, f"{role}:")))
        return found

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for kept, (cost, audit, out) in inserted(best).items():
            offer(after, kept, (cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                offer(after, kept + role[:1], (cost + more, audit + "K", (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    offer(after, kept + new[0], (cost + 1 + more, audit + "R", (*out, f"{new}:{text}")))
        best = after
    cost, audit, out = min(way for kept, way in inserted(best).items() if GOOD.match(kept))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(rng, size):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return [(rng.choice([None, *range(size + 2)]), rng.choice(roles), rng.choice(["Yes.", "Why?", "and so", " ", None, "No! ", f"{rng.random()}."]))
            for _ in range(size)]


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_repairs_are_the_cheapest_and_alphabetically_least(spark, block_turns):
    rng = random.Random(block_turns)
    talks = {i: made_up(rng, rng.randrange(1, 14)) for i in range(150)}
    rows = [(i, *turn, "a column of the same name") for i, talk in talks.items() for turn in talk]
    got = {r["conv_id"]: tuple(r)[1:] for r in C.reports(spark.createDataFrame(rows, SCHEMA), block_turns).collect()}
    assert got == {i: expected(talk) for i, talk in talks.items()}


def test_one_long_conversation_spreads_over_blocks(spark):
    rng = random.Random(5)
    talk = [(i, rng.choice(["user", "assistant"]), f"{i}." + "x" * 3000 * (i == 7)) for i in range(3000)] + [(9, "user", "again.")] * 500
    rows = [(None, 1, "user", "no conversation.", ""), *((1, *turn, "") for turn in talk)]
    (got,) = C.reports(spark.createDataFrame(rows, SCHEMA), 64).collect()
    assert tuple(got)[1:] == expected(talk)


def test_no_turns_give_no_reports(spark):
    assert C.reports(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repaired_turns_follow_each_other(spark):
    rows = [(1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "user", "Anyone?", ""), (1, 3, "assistant", "Yes.", "")]
    done = C.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").collect()
    assert [(r["edit"], r["role"], r["was"]) for r in done] == [
        ("K", "system", "system"), ("D", "user", "user"), ("K", "user", "user"), ("K", "assistant", "assistant")]
