"""Repairs the role order of chat conversations with the fewest, cheapest edits.

A repaired conversation is empty, or an optional system turn followed by one or more pairs
of a user and an assistant turn.  Turns can be kept (0), given the role user or assistant
(``R``, 1) or deleted (``D``, 2), and empty turns can be inserted (``I``, 5); a truncated
turn that stays adds 5.  Blank turns and repeats of an earlier turn are always deleted.

The edits are found by Hirschberg's divide and conquer.  What was kept so far puts a
conversation in one of four states (nothing yet, after system, after user, after assistant).
A vector of costs from the front and one from the back meet in the middle, the cheapest
crossing whose edits are alphabetically least is chosen, and both halves are solved alike, so
no table of all turns and states is ever held.  Long conversations are cut into blocks that
are solved apart: the same search over the blocks' costs first fixes the states between them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trafficlens.llm.tables import settled

BLOCK_TURNS = 1024
TRUNCATED, RENAMED, DELETED, INSERTED = 5, 1, 2, 5
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FAR = 1 << 40  # cost of what can't be reached

# The state after a turn that is inserted or renamed: a user turn, or an assistant's after it.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
END = "$"
REPEATS = "x"  # the edit of all further copies of a turn
EDIT = ("conv_id", "turn", "edit", "role", "text", "was", "fault", "times")

# A turn is one character: the initial of its role (``-`` for others), in upper case if it is
# truncated, or DROP if it must go.
DROP = "x"
Steps = tuple[tuple[tuple[int, int], ...], ...]


@lru_cache(maxsize=None)
def options(turn: str, before: int) -> dict[int, tuple[int, str]]:
    """For each state after ``turn``: the cheapest cost and least edits that lead there."""
    found: dict[int, tuple[int, str]] = {}
    at = before
    for inserts in range(3):
        cost, edits, extra = INSERTED * inserts, "I" * inserts, TRUNCATED * turn.isupper()
        if turn == END:
            ends = [(ASSISTANT, 0, END)] if at in (NOTHING, ASSISTANT) else []
        else:
            ends = [(at, DELETED, "D")]
            if turn != DROP:
                ends.append((NEXT[at], RENAMED + extra, "R"))
                if (at, turn.lower()) in KEPT:
                    ends.append((KEPT[at, turn.lower()], extra, "K"))
        for state, more, edit in ends:
            found[state] = min(found.get(state, (FAR, "")), (cost + more, edits + edit))
        at = NEXT[at]
    return found


def ranked(ways: dict[int, tuple]) -> tuple[tuple[int, int], ...]:
    """Cost and alphabetical rank for each state; ``ways`` holds costs and what orders the edits."""
    order = sorted(ways, key=lambda state: ways[state][1:])
    return tuple((ways[s][0], order.index(s)) if s in ways else (FAR, len(order)) for s in STATES)


@lru_cache(maxsize=None)
def turn_steps(turn: str) -> Steps:
    return tuple(ranked(options(turn, before)) for before in STATES)


def advance(front: tuple[tuple[int, int], ...], steps: Steps) -> tuple[tuple[int, int], ...]:
    """The vector from the front, carried over one more turn or block.

    No edits are the beginning of others that use up the same turns, so the rank of what
    came before decides first.
    """
    ways = {}
    for after in STATES:
        cost, rank, before = min((front[p][0] + steps[p][after][0], front[p][1], p) for p in STATES)
        if cost < FAR:
            ways[after] = (cost, rank, steps[before][after][1])
    return ranked(ways)


def retreat(back: tuple[int, ...], steps: Steps) -> tuple[int, ...]:
    """The vector from the back, carried over one more turn or block."""
    return tuple(min(min(steps[p][q][0] + back[q] for q in STATES), FAR) for p in STATES)


@lru_cache(maxsize=1 << 16)
def advance_turn(front: tuple[tuple[int, int], ...], turn: str) -> tuple[tuple[int, int], ...]:
    """:func:`advance` over a turn, with costs above the least one; few such vectors exist."""
    after = advance(front, turn_steps(turn))
    least = min(cost for cost, _ in after)
    return tuple((cost - least if cost < FAR else FAR, rank) for cost, rank in after)


@lru_cache(maxsize=1 << 16)
def retreat_turn(back: tuple[int, ...], turn: str) -> tuple[int, ...]:
    before = retreat(back, turn_steps(turn))
    least = min(before)
    return tuple(cost - least if cost < FAR else FAR for cost in before)


def crossings(items: Sequence, start: int, end: int, ahead=advance_turn, behind=retreat_turn) -> list[int]:
    """The states between ``items`` (turns, or blocks with other steppers) on the best way."""
    found = [start] * (len(items) + 1)
    found[-1] = end
    halves = [(0, len(items))]
    while halves:
        low, high = halves.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        front = tuple((0 if s == found[low] else FAR, 0) for s in STATES)
        for i in range(low, middle):
            front = ahead(front, items[i])
        back = tuple(0 if s == found[high] else FAR for s in STATES)
        for i in range(high - 1, middle - 1, -1):
            back = behind(back, items[i])
        found[middle] = min(STATES, key=lambda s: (front[s][0] + back[s], front[s][1]))
        halves += [(low, middle), (middle, high)]
    return found


@lru_cache(maxsize=1 << 14)
def edits(turns: str, start: int, end: int) -> str:
    """The edits of a block between two states: for each turn the turns inserted before it,
    then its own edit, with a space between turns.

    Renamed and inserted turns are in lower case where they become the assistant's.
    """
    out, at = [], crossings(turns, start, end)
    for turn, before, after in zip(turns, at, at[1:]):
        letters = ""
        for edit in options(turn, before)[after][1].rstrip(END):
            if edit in "IR":
                before = NEXT[before]
                edit = edit.lower() if before == ASSISTANT else edit
            letters += edit
        out.append(letters)
    return " ".join(out)


@lru_cache(maxsize=1 << 14)
def block_steps(turns: str) -> list[int]:
    """Costs and ranks of a whole block from each state to each, in one flat list."""
    flat = []
    for start in STATES:
        front = tuple((0 if s == start else FAR, 0) for s in STATES)
        for turn in turns:
            front = advance(front, turn_steps(turn))
        flat += [x for way in front for x in way]
    return flat


@F.pandas_udf(T.ArrayType(T.LongType()))
def steps_of(turns: pd.Series) -> pd.Series:
    return turns.map(block_steps)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def states_between(blocks: pd.Series) -> pd.Series:
    """The states before each block and after the last turn, from the blocks' flat lists."""
    def solve(flat) -> list[int]:
        pairs = [[tuple(map(int, f[i:i + 2])) for i in range(0, 32, 2)] for f in flat]
        items = [tuple(tuple(p[i:i + 4]) for i in range(0, 16, 4)) for p in pairs]
        return crossings([*items, turn_steps(END)], NOTHING, ASSISTANT, advance, retreat)[:-1]
    return blocks.map(solve)


@F.pandas_udf(T.StringType())
def edits_of(turns: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    """Edits of blocks; without an end state the conversation ends there."""
    return pd.Series([edits(t, int(s), int(e)) if e >= 0 else edits(t + END, int(s), ASSISTANT)
                      for t, s, e in zip(turns, start, end)], dtype=object)


def examined(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``copies`` and their first ``fault``: blank, duplicate, truncated or none."""
    text = F.coalesce("text", F.lit(" "))
    rows = (turns.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
            .withColumn("timed", F.col("turn").isNotNull()).withColumn("time", F.coalesce("turn", F.lit(0))))
    # the earliest of equal turns; as repeats are counted, each is one row on both sides of the join
    first = rows.groupBy("conv_id", "said").agg(F.min(F.struct("timed", "time")).alias("t")).select(
        "conv_id", "said", "t.*", F.lit(True).alias("first"))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise("none"))
    return rows.join(first, ["conv_id", "said", "timed", "time"], "left").select(
        "conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def in_blocks(rows: DataFrame, block_turns: int) -> DataFrame:
    """One row for each conversation and ``block`` of consecutive turns, which ``turns`` holds in order.

    Turns are dealt out by ranges of their place, so a long conversation spreads over many tasks.
    """
    place = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ordered = rows.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("at", F.monotonically_increasing_id())
    return ordered.groupBy("conv_id", F.floor(F.col("at") / block_turns).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "turn", "role", "text", "copies", "fault"))).alias("turns"))


def coded(turn):
    initial = F.when(F.substring(turn["role"], 1, 1).isin("s", "u", "a"), F.substring(turn["role"], 1, 1)).otherwise("-")
    return (F.when(turn["fault"].isin("blank", "duplicate"), DROP)
            .when(turn["fault"] == "truncated", F.translate(initial, "sua-", "SUAO")).otherwise(initial))


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The cheapest edits of every conversation, in order; ties go to the alphabetically least edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  The
    result has ``conv_id``, ``place`` (edits of a conversation follow its order), ``turn``,
    ``edit`` (``K``, ``R``, ``D`` or ``I``), ``role`` and ``text`` after the edit, ``was``
    (the role before it), ``fault`` and ``times``, which is above 1 for repeats deleted alike.

    Turns are taken by number, those without one first, then by role and text.  A null role or
    text counts as one space, so it is no role and blank.  Rows without a conversation go.
    """
    blocks = settled(in_blocks(examined(turns), block_turns).withColumn("codes", F.array_join(F.transform("turns", coded), "")),
                     "conversation-blocks")
    parts = F.sort_array(F.collect_list(F.struct("block", "steps")))
    states = (blocks.select("conv_id", "block", steps_of("codes").alias("steps")).groupBy("conv_id").agg(parts.alias("parts"))
              .withColumn("states", states_between("parts.steps"))
              .select("conv_id", F.posexplode("parts.block").alias("i", "block"), "states")
              .select("conv_id", "block", F.get("states", F.col("i")).alias("start"),
                      F.when(F.col("i") < F.size("states") - 2, F.get("states", F.col("i") + 1)).otherwise(-1).alias("end")))
    done = blocks.join(states, ["conv_id", "block"]).withColumn("edits", F.split(edits_of("codes", "start", "end"), " "))
    last = F.element_at("turns", -1)["at"] + 1  # the place of what is inserted after the last turn
    each = done.select("conv_id", last.alias("last"), F.explode(F.arrays_zip("turns", "edits")).alias("e")).select(
        "conv_id", "last", "e.turns", F.concat("e.edits", F.when(F.col("e.turns.copies") > 1, REPEATS).otherwise("")).alias("edits"))
    each = each.select("conv_id", "last", "turns", F.posexplode(F.regexp_extract_all("edits", F.lit("."), F.lit(0))).alias("step", "code"))
    edit = F.when(F.col("code") == REPEATS, "D").otherwise(F.upper("code"))
    new, repeat = edit == "I", F.col("code") == REPEATS
    fault = F.when(repeat & (F.col("turns.fault") != "blank"), "duplicate").otherwise(F.col("turns.fault"))
    given = F.when(F.col("code").isin("i", "r"), "assistant").when(F.col("code").isin("I", "R"), "user")
    return each.select(
        "conv_id", F.coalesce("turns.at", "last").alias("place"), "step", F.when(~new, F.col("turns.turn")).alias("turn"),
        edit.alias("edit"), F.coalesce(given, "turns.role").alias("role"), F.when(new, "").otherwise(F.col("turns.text")).alias("text"),
        F.when(~new, F.col("turns.role")).alias("was"), F.when(~new, fault).alias("fault"),
        F.when(repeat, F.col("turns.copies") - 1).otherwise(1).alias("times"))


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")
COSTS = {"K": 0, "R": RENAMED, "D": DELETED, "I": INSERTED}


class Report:
    """What is known of one conversation while its edits pass by in order."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "none"), 0)
        self.first = self.turn = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn, edit, role, text, was, fault, times) -> None:
        self.audit.append(edit * times)
        self.cost += COSTS[edit] * times + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"
        if edit == "I":
            return
        self.faults[fault] += times
        initial = was[:1]
        self.illegal += times - 1 + (self.initial is not None and self.initial + initial not in ("su", "ua", "au"))
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def reports(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each conversation: faults of its turns, and cost, edits and digest of its repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow each
    other, and ``repaired_sha256`` digests the repaired turns as ``role:text`` lines.  Edits
    stream past in order, so a long conversation needs no more memory than its ``audit``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    done = repair(turns, block_turns).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in REPORT.split(", ")]
        types = [pa.int64()] * 6 + [pa.string()] * 2
        conversation, report = None, None
        for batch in itertools.chain(batches, [None]):
            ids, rows = [], []
            for conv_id, *edit in zip(*(batch[name].to_pylist() for name in EDIT)) if batch else [(None,)]:
                if report is not None and conv_id != conversation:
                    ids.append(conversation)
                    rows.append(report.row())
                    report = None
                if conv_id is not None:
                    conversation, report = conv_id, report or Report()
                    report.add(*edit)
            if rows:
                columns = [pa.array(ids, id_type), *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", *names])

    id_type = to_arrow_type(turns.schema["conv_id"].dataType)
    return done.select(*EDIT).mapInArrow(stream, f"conv_id {kind}, {REPORT}")
