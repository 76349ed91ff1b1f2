"""SCD 1 and 2 on a hand-made change log: late changes, ties, replays, NULL keys and NULL values."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators import cdc
from strata.streaming.silver import FoldPlan, apply_touched
from strata.sources.tables import Warehouse

# A made-up change log for the test: (key, value, sequence, tie-break).
SCHEMA = "k INT, v STRING, seq INT, tiebreak INT"
BATCH1 = [(1, "A", 10, 1), (1, "A", 30, 2), (2, "X", 10, 3), (2, "Y", 10, 4),
          (3, None, 10, 5), (3, None, 20, 6), (3, "Z", 30, 7), (None, "N", 10, 8)]
BATCH2 = [(1, "B", 20, 9), (2, "Y", 10, 4)]


def history(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = cdc.scd2(df, ["k"], "seq", ["tiebreak"], track=["v"])
    return [(r.k, r.v, r["__START_AT"], r["__END_AT"]) for r in out.collect()]


def _key(t):
    return tuple((x is None, x) for x in t)


def test_scd2_after_first_batch(spark):
    got = sorted(history(spark, BATCH1), key=_key)
    assert got == sorted([(1, "A", 10, None), (2, "Y", 10, None), (3, None, 10, 30), (3, "Z", 30, None),
                          (None, "N", 10, None)], key=_key)


def test_late_change_rewrites_history_and_replay_changes_nothing(spark):
    got = sorted(history(spark, BATCH1 + BATCH2), key=_key)
    assert got == sorted([(1, "A", 10, 20), (1, "B", 20, 30), (1, "A", 30, None), (2, "Y", 10, None),
                          (3, None, 10, 30), (3, "Z", 30, None), (None, "N", 10, None)], key=_key)


def test_scd1_either_batch(spark):
    for rows in (BATCH1, BATCH1 + BATCH2):
        df = spark.createDataFrame(rows, SCHEMA)
        got = {r.k: r.v for r in cdc.scd1(df, ["k"], "seq", ["tiebreak"]).collect()}
        assert got == {1: "A", 2: "Y", 3: "Z", None: "N"}


def test_deletes_hide_and_later_change_restores(spark):
    rows = [(1, "a", 1, "I"), (1, "a", 2, "D"), (2, "b", 1, "I"), (2, "b", 2, "D"), (2, "c", 3, "U"), (3, "z", 5, "D")]
    df = spark.createDataFrame(rows, "k INT, v STRING, seq INT, op STRING")
    got = {r.k: r.v for r in cdc.scd1(df, ["k"], "seq", ["v"], deleted="upper(trim(op)) = 'D'").collect()}
    assert got == {2: "c"}


def test_dedup_counts_copies(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 1), (1, "a", 2)]
    df = spark.createDataFrame(rows, "k INT, v STRING, seq INT")
    got = sorted((r.seq, r.v, r.copies) for r in cdc.dedup_changes(df, ["k"], "seq", ["v"], copies="copies").collect())
    assert got == [(1, "b", 3), (2, "a", 1)]


def test_tracked_columns_update_in_place(spark):
    # Version opens only when t changes; u is updated in place on the open version.
    rows = [(1, "x", "u1", 10), (1, "x", "u2", 20), (1, "y", "u3", 30)]
    df = spark.createDataFrame(rows, "k INT, t STRING, u STRING, seq INT")
    out = cdc.scd2(df, ["k"], "seq", ["t", "u"], track=["t"], update_in_place=True)
    got = sorted(((r.t, r.u, r["__START_AT"], r["__END_AT"]) for r in out.collect()), key=_key)
    assert got == [("x", "u2", 10, 30), ("y", "u3", 30, None)]


def test_diff_labels_changes(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k INT, v STRING")
    after = spark.createDataFrame([(2, "b"), (3, "C"), (4, "d")], "k INT, v STRING")
    got = sorted((r.k, r.change_type) for r in cdc.diff(before, after, ["k"]).collect())
    assert got == [(1, "delete"), (3, "update"), (4, "insert")]


def test_touched_key_upsert_equals_full_fold(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    plan = FoldPlan(["k"], "seq", ["tiebreak", "v"], 2, [])
    log1 = spark.createDataFrame(BATCH1, SCHEMA)
    apply_touched(wh, "t", log1, log1.select("k"), plan)
    log2 = spark.createDataFrame(BATCH1 + BATCH2, SCHEMA)
    stored, previous = apply_touched(wh, "t", log2, spark.createDataFrame(BATCH2, SCHEMA).select("k"), plan)
    full = cdc.scd2(log2, ["k"], "seq", ["tiebreak", "v"])
    assert sorted(map(tuple, stored.collect()), key=_key) == sorted(map(tuple, full.select(*stored.columns).collect()), key=_key)
    assert previous is not None


rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["a", "b", None]), st.integers(0, 4), st.integers(0, 3)),
    min_size=1, max_size=12,
)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_scd2_properties(spark, rows, seed):
    """Any order and split of the log gives the same history; versions tile; current equals SCD 1."""
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    order = ["tiebreak", "v"]
    ha = sorted(map(tuple, cdc.scd2(a, ["k"], "seq", order).collect()), key=_key)
    hb = sorted(map(tuple, cdc.scd2(b.unionByName(b), ["k"], "seq", order).collect()), key=_key)
    assert ha == hb
    hist = cdc.scd2(a, ["k"], "seq", order)
    per_key: dict = {}
    for r in hist.collect():
        per_key.setdefault(r.k, []).append((r["__START_AT"], r["__END_AT"]))
    for spans in per_key.values():
        spans.sort(key=_key)
        assert sum(1 for _, e in spans if e is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < s2
    current = {(r.k, r.v, r.tiebreak) for r in cdc.current_versions(hist).collect()}
    latest = {(r.k, r.v, r.tiebreak) for r in cdc.scd1(a, ["k"], "seq", order).collect()}
    assert {(k, v) for k, v, _ in current} == {(k, v) for k, v, _ in latest}
