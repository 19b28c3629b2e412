"""Flows, exposure and incidents on small packet tables made up here."""

import datetime as dt
import random
from collections import Counter

from trafficlens.operators import flows, incidents
from trafficlens.session import settle

DAY = dt.datetime(2026, 3, 2)
MINUTE = dt.timedelta(seconds=60)
SCHEMA = "ts timestamp, src_ip string, dst_ip string, protocol string, size_kb decimal(18,6)"


def table(spark, rows):
    """Rows of (seconds after midnight, source, destination, protocol, size)."""
    typed = spark.createDataFrame([(DAY + dt.timedelta(seconds=s), *names, None if kb is None else str(kb)) for s, *names, kb in rows],
                                  SCHEMA.replace("decimal(18,6)", "string"))
    return typed.withColumn("size_kb", typed.size_kb.cast("decimal(18,6)"))


def test_a_pause_of_a_minute_keeps_a_flow_together(spark):
    late = 86_400 - 30
    df = table(spark, [(10.5, "a", "b", "TCP", 1), (70.5, "a", "b", "TCP", 2), (130.500001, "a", "b", "TCP", 4), (130.500001, "a", "b", "TCP", 4),
                       (11, "b", "a", "TCP", None), (11, "a", "b", "tcp", 5), (12, "a", None, "TCP", 6), (13, "a", "b", None, 7),
                       (late, "a", "b", "TCP", 8), (late + 60, "a", "b", "TCP", -3)])
    found = {(r["src_ip"], r["protocol"], (r["flow_start"] - DAY).total_seconds()): ((r["flow_end"] - r["flow_start"]).total_seconds(), r["packets"], r["volume_kb"])
             for r in flows.flow_records(df).collect()}
    assert found == {("a", "TCP", 10.5): (60, 2, 3.0), ("a", "TCP", 130.500001): (0, 2, 8.0), ("b", "TCP", 11): (0, 1, 0.0),
                     ("a", "tcp", 11): (0, 1, 5.0), ("a", "TCP", late): (60, 2, 5.0)}


def test_flows_equal_plain_sorting(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(5000) / 2, rng.choice("ab"), rng.choice("cd"), "TCP", rng.randrange(9)) for _ in range(600)]
    for gap in (7, 60):
        expected, last = Counter(), {}
        for s, *pair, _, kb in sorted(rows):
            start, end = last.get(tuple(pair), (None, None))
            start = s if end is None or s - end > gap else start
            last[tuple(pair)] = start, s
            expected[(*pair, start)] += 1
        got = {(r["src_ip"], r["dst_ip"], (r["flow_start"] - DAY).total_seconds()): r["packets"] for r in flows.flow_records(table(spark, rows), gap).collect()}
        assert got == dict(expected)


def reached(rows, suspect):
    """Exposure by going through all packets in order of time."""
    since, found = {suspect: -1}, {}
    for time in sorted({row[0] for row in rows}):
        new = {}
        for s, src, dst, *_ in rows:
            if s == time and src is not None and dst is not None and since.get(src, time) < time and dst not in since:
                new[dst] = min(new.get(dst, src), src)
        since |= dict.fromkeys(new, time)
        found |= {dst: (time, src) for dst, src in new.items()}
    return found


def traced(df, suspect):
    return {r["address"]: ((r["exposed_at"] - DAY).total_seconds(), r["from_address"]) for r in flows.exposure(df, suspect, settle).collect()}


def test_exposure_equals_a_search_in_order_of_time(spark):
    names = [f"h{i}" for i in range(25)]
    for seed in range(3):
        rng = random.Random(seed)
        rows = [(rng.randrange(40), rng.choice(names), rng.choice([*names, None]), "TCP", 1) for _ in range(90)]
        assert traced(table(spark, rows), "h0") == reached(rows, "h0")


def test_exposure_follows_long_chains_and_cycles(spark):
    chain = [(i, f"h{i}", f"h{i + 1}", "TCP", 1) for i in range(12)]
    back = [(20, "h12", "h3", "TCP", 1), (21, "h12", "h0", "TCP", 1), (22, "h5", "h5", "TCP", 1)]
    same_time = [(7, "h8", "x", "TCP", 1), (8, "h8", "y", "TCP", 1), (8, "h2", "y", "TCP", 1)]  # h8 is exposed at 7
    found = traced(table(spark, chain + back + same_time + chain), "h0")
    assert found == {f"h{i + 1}": (i, f"h{i}") for i in range(12)} | {"y": (8, "h2")}


def test_a_table_without_addresses_exposes_nobody(spark):
    df = table(spark, [(1, None, "a", "TCP", 1), (1, "a", None, "TCP", 1)])
    assert flows.busiest_source(df) is None and flows.exposure(df, "a", settle).count() == 0


def test_touching_windows_are_one_incident_with_all_its_traffic(spark):
    at = lambda s: DAY + dt.timedelta(seconds=s)
    midnight = 86_400
    windows = [(1, "a", 0, 10), (1, "a", 10, 20), (1, "a", 31, 41), (1, "b", 20, 30), (2, "a", midnight - 5, midnight + 5), (2, "a", midnight, midnight + 10)]
    answers = spark.createDataFrame([(r, k, at(s), at(e), float(s)) for r, k, s, e in windows],
                                    "rule_id bigint, key string, window_start timestamp, window_end timestamp, volume_kb double")
    rules = spark.createDataFrame([(1, "src_ip"), (2, "src_ip")], "rule_id bigint, dimension string")
    rng = random.Random(1)
    rows = [(rng.choice([rng.randrange(0, 100) / 2, midnight + rng.randrange(-20, 40) / 2]), rng.choice("ab"), "c", "a", rng.choice([None, 1, 2.5])) for _ in range(400)]
    rows += [(0, "a", "c", "TCP", 100), (20, "a", "c", "TCP", 1000), (20, "a", "c", "TCP", 1000)]
    got = {(r["rule_id"], r["key"], r["incident_start"]): (r["incident_end"], r["windows"], r["max_kb"], r["packets"], r["volume_kb"])
           for r in incidents.incident_traffic(incidents.merge_answers(answers), rules, table(spark, rows)).collect()}

    def expected(key, start, end, n, most):
        kb = [kb for s, src, *_, kb in rows if src == key and start <= s < end and kb is not None]
        return at(end), n, float(most), len(kb), float(sum(kb))

    assert got == {(1, "a", at(0)): expected("a", 0, 20, 2, 10), (1, "a", at(31)): expected("a", 31, 41, 1, 31),
                   (1, "b", at(20)): expected("b", 20, 30, 1, 20),
                   (2, "a", at(midnight - 5)): expected("a", midnight - 5, midnight + 10, 2, midnight)}
