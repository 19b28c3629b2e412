"""Streaming jobs over made-up landed files: stream equals batch, however files are cut into
batches, and a restart from the checkpoint neither loses nor repeats rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from trafficlens.schema import LANDED_LINE_SCHEMA, RULE_SCHEMA
from trafficlens.streaming import landing as L
from trafficlens.streaming import windows as W
from trafficlens.streaming.marks import make_folder, run_to_end

EPOCH = 1704067200
T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def landed_rows(n_files=8, lines_per_file=5):
    # made-up landing files; file 6 re-delivers the path of file 3 and one line is malformed
    rows = []
    for f in range(n_files):
        path = f"landing/src-1/Packets{EPOCH + f}"
        if f == 5:
            path = f"landing/src-1/Packets{EPOCH + 2}"
        for i in range(lines_per_file):
            value = f"{i + 1} ipv4 10.0.0.{(f + i) % 3} 10.0.9.1 TCP {i + f + 1}.5"
            if f == 3 and i == 2:
                value = "3 ipv4 broken"
            rows.append((f + 1, path, 1, at(3 * f), i + 1, value))
    return rows


def land(spark, rows, root, files):
    """Put some files into the landing folder; returns the stream that watches it."""
    folder = make_folder(spark, f"{root}/landing")
    spark.createDataFrame([row for row in rows if row[0] in files], LANDED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(LANDED_LINE_SCHEMA).parquet(folder)


def ingest(spark, rows, root, files):
    run_to_end(L.run_ingest(land(spark, rows, root, files), root, f"{root}/ingest-checkpoint"))
    return L.stored_packets(spark, root, streaming=True)


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    rows = landed_rows()
    for files in (range(1, 5), range(5, 9)):
        ingest(spark, rows, scratch, files)
    got = L.stored_packets(spark, scratch)
    # 8 files of 5 lines, minus the re-delivered file and one malformed line
    assert got.count() == 7 * 5 - 1
    assert got.select("file_id").distinct().count() == 7
    assert got.groupBy("file_id", "line_no").count().where("count > 1").count() == 0
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert [(r["reject_reason"], r["value"]) for r in quarantine.collect()] == [("too_few_fields", "3 ipv4 broken")]


def test_a_batch_tried_again_changes_nothing(spark, scratch):
    first = spark.createDataFrame(landed_rows(2), LANDED_LINE_SCHEMA)
    L.ingest_batch(first, scratch, 0)
    before = L.stored_packets(spark, scratch).inputFiles()
    L.ingest_batch(first, scratch, 0)
    assert L.stored_packets(spark, scratch).inputFiles() == before
    L.ingest_batch(first, scratch, 1)  # the same paths once more
    assert L.stored_packets(spark, scratch).count() == 10


def late_files():
    """Made-up files in order of arrival: the seconds they were opened jump back and forth."""
    opened = [0, 40, 5, 130, 71, 69, 60, 200, 139, 141, 135, 128, 400, 330, 341, 339]
    return [(i + 1, f"landing/src-{i}/Packets{EPOCH + s}", i, at(500 + i // 3), n, f"{n} ipv4 {'ab'[n % 2]} c TCP {i + 1}.25")
            for i, s in enumerate(opened) for n in range(1, 4)]


def counted_by_file(rows, size=10, slide=2, delay=60):
    """Window volumes when files are taken one at a time, each behind its own watermark."""
    sums, latest = defaultdict(float), None
    for file_id in sorted({row[0] for row in rows}):
        lines = [row for row in rows if row[0] == file_id]
        second = int(lines[0][1].rpartition("Packets")[2]) - EPOCH
        for *_, value in lines:
            _, _, key, _, _, kb = value.split()
            for start in range(second - second % slide - size + slide, second + 1, slide):
                if latest is None or start + size > latest - delay:
                    sums[at(start), key] += float(kb)
        latest = second if latest is None else max(latest, second)
    return dict(sums)


@pytest.mark.parametrize("cuts", [(16,), (1, 5, 16), (3, 4, 8, 9, 13, 16)])
def test_volume_ignores_how_files_are_cut_into_batches(spark, scratch, cuts):
    rows, low = late_files(), 0
    for high in cuts:
        volumes = W.volume_windows(ingest(spark, rows, scratch, range(low + 1, high + 1)))
        run_to_end(W.run_windows(volumes, f"{scratch}/volume"))
        low = high
    got = W.windows_so_far(spark, volumes, f"{scratch}/volume").collect()
    assert len(got) == len({(r["window"]["start"], r["key"]) for r in got})
    assert {(r["window"]["start"], r["key"]): float(r["sum"]) for r in got} == counted_by_file(rows)
    state = spark.read.format("statestore").load(f"{scratch}/volume/checkpoint")
    # the watermark stands a minute before the latest file; what ended by then has left the state
    assert state.agg(F.min("key.window.end")).first()[0] > at(400 - 60)


def test_seconds_and_words_are_counted_once_over_restarts(spark, scratch):
    rows = landed_rows()
    for files in (range(1, 4), range(4, 9)):
        seconds = W.second_windows(ingest(spark, rows, scratch, files))
        run_to_end(W.run_windows(seconds, f"{scratch}/seconds"))
    got = {r["window"]["start"]: (r["count"], float(r["sum"])) for r in W.windows_so_far(spark, seconds, f"{scratch}/seconds").collect()}
    assert got == {at(3 * f): (5 - (f == 3), sum(i + f + 1.5 for i in range(5) if (f, i) != (3, 2))) for f in range(8) if f != 5}

    schema = "logged_at timestamp, value string"
    words = W.word_windows(spark.readStream.schema(schema).parquet(make_folder(spark, f"{scratch}/log")))
    for part in ([(at(0.2), "KB kb  "), (at(0.9), "kb")], [(at(0.95), "kb"), (at(7), None), (at(9), "")]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        run_to_end(W.run_windows(words, f"{scratch}/words"))
    got = {(r["window"]["start"], r["word"]): r["count"] for r in W.windows_so_far(spark, words, f"{scratch}/words").collect()}
    assert got == {(at(0), "KB"): 1, (at(0), "kb"): 3, (at(0), ""): 2, (at(9), ""): 1}


RULES = [
    # id, dimension, kind, param, window, slide, label, created, cancelled (seconds; made up)
    (1, "src_ip", "topk", 2.0, 4, 2, "from the start", -10, None),
    (2, "protocol", "bandh", 0.2, 3, 1, "cancelled while stopped", -10, 20),
    (3, "src_ip", "devx", 0.0, 5, 1, "added while stopped", 14, None),
    (4, "src_ip", "topk", 1.0, 6, 3, "added late, for time that has passed", 5, 26),
    (5, "src_ip", "nonsense", 1.0, 6, 3, "never valid", -10, None),
]


def rule_table(spark, rules):
    time = lambda s: None if s is None else at(s)
    return spark.createDataFrame([(*rule[:7], time(rule[7]), time(rule[8])) for rule in rules], RULE_SCHEMA)
