"""Shards on small tables made up here."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import sharding as S

SCHEMA = "doc_id bigint, text string, shard string"


def places(spark, shards, n=20000):
    return [r[0] for r in spark.range(n).select(S.shard_of(F.col("id"), shards).alias("s")).collect()]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    now, grown, more = (places(spark, S.layout(n)) for n in (8, 9, 10))
    for before, after, new in ((now, grown, 8), (grown, more, 9)):
        moved = [b for a, b in zip(before, after) if a != b]
        assert set(moved) == {new} and abs(len(moved) / len(now) - 1 / (new + 1)) < 0.01
    assert all(abs(count / len(now) - 1 / 8) < 0.01 for count in Counter(now).values())


def test_a_new_weight_moves_rows_only_where_weights_change(spark):
    shards = S.layout(8)
    heavier = [replace(s, weight=3.0) if s.number == 5 else s for s in shards]
    before, after = places(spark, shards), places(spark, heavier)
    region, rack = ({s.number: getattr(s, level) for s in shards} for level in ("region", "rack"))
    moves = {(a, b) for a, b in zip(before, after) if a != b}
    assert moves and all(region[b] == region[5] for a, b in moves if region[a] != region[b])
    assert all(rack[b] == rack[5] for a, b in moves if region[a] == region[b] and rack[a] != rack[b])
    assert all(b == 5 for a, b in moves if rack[a] == rack[b])
    assert abs(after.count(5) / len(after) - 3 / 10) < 0.02


def test_shards_without_weight_stay_empty_and_wrong_weights_fail(spark):
    shards = [replace(s, weight=0.0) if s.number == 2 else s for s in S.layout(8)]
    assert set(places(spark, shards)) == {0, 1, 3, 4, 5, 6, 7}
    for bad in ([], [replace(shards[0], weight=-1.0)], [replace(shards[0], weight=0.0)]):
        with pytest.raises(ValueError):
            S.shard_of(F.lit(1), bad)


def test_slots_have_no_gaps_and_odd_rows_keep_their_place(spark):
    texts = {0: None, 1: "", 2: "é\n" * 3, 3: "x" * 200_000}
    rows = [(i, texts.get(i, f"text {i}"), "a column of the same name") for i in range(300)] + [(7, "copy", "")] * 200 + [(None, "no id", "")] * 5
    got = S.shard_rows(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(rows)
    for shard in range(8):
        held = sorted((r for r in got if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in held] == list(range(len(held)))
        ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in held]
        assert ids == sorted(ids)
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == len({r["shard"] for r in got if r["doc_id"] is None}) == 1
    found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got}
    assert all(found[i] == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items())
    assert all(r["grown_shard"] in (r["shard"], 8) for r in got)


def test_no_documents_give_no_slots(spark):
    assert S.shard_rows(spark.createDataFrame([], SCHEMA)).count() == 0
