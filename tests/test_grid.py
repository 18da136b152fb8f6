"""The differencing engine: worked examples, the legacy rules, properties and plan shape."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dailydiff.operators.grid import cumulative_to_delta, dense_grid
from dailydiff.operators.incremental import batch_deltas

D = dt.date


def deltas(spark, rows, keys=("feed_id",)):
    df = spark.createDataFrame(rows, "feed_id bigint, day date, series_code string, total bigint")
    out = cumulative_to_delta(df, list(keys)).collect()
    return {(r.feed_id, r.day, r.series_code): r.delta for r in out}


def test_worked_examples(spark):
    rows = [
        (1, D(2021, 4, 7), "X", 7), (1, D(2021, 4, 8), "X", 37),
        (1, D(2021, 4, 7), "AB", 19046), (1, D(2021, 4, 8), "AB", 19150),
    ]
    got = deltas(spark, rows)
    assert got[(1, D(2021, 4, 7), "X")] == 0
    assert got[(1, D(2021, 4, 8), "X")] == 30
    assert got[(1, D(2021, 4, 7), "AB")] == 0
    assert got[(1, D(2021, 4, 8), "AB")] == 104


def test_drop_then_rise_from_lowered_total(spark):
    rows = [(1, D(2021, 4, i + 1), "AB", t) for i, t in enumerate([130, 125, 135])]
    got = deltas(spark, rows)
    assert [got[(1, D(2021, 4, i + 1), "AB")] for i in range(3)] == [0, 0, 10]


def test_empty_payload_day_counts_as_zero_then_whole_total(spark):
    # AB reports 5, then an empty payload, then 8: the empty day reads as 0.
    rows = [(1, D(2021, 4, 1), "AB", 5), (1, D(2021, 4, 2), None, None), (1, D(2021, 4, 3), "AB", 8)]
    got = deltas(spark, rows)
    assert [got[(1, D(2021, 4, i), "AB")] for i in (1, 2, 3)] == [0, 0, 8]
    assert (1, D(2021, 4, 2), None) not in got


EDGE_FEED = [
    ("2021-04-08", {"AB": 150, "IS": 70, "CJ": 9}),
    ("2021-04-07", {"AB": 140, "IS": 66, "CJ": 5}),
    ("2021-04-04", {"AB": 135, "IS": 60}),
    ("2021-04-03", {"AB": 125}),
    ("2021-04-02", {"AB": 130, "IS": 55}),
    ("2021-04-01", {"AB": 100, "IS": 50}),
]


def edge_rows(revise=None):
    rows = []
    for day, payload in EDGE_FEED:
        for code, total in payload.items():
            if revise and (day, code) in revise:
                total = revise[(day, code)]
            rows.append((1, D.fromisoformat(day), code, total))
    return rows


def test_edge_feed_full_load(spark):
    got = deltas(spark, edge_rows())
    expect = {
        "2021-04-01": (0, 0, 0), "2021-04-02": (30, 0, 5), "2021-04-03": (0, 0, 0),
        "2021-04-04": (10, 0, 60), "2021-04-07": (5, 5, 6), "2021-04-08": (10, 4, 4),
    }
    for day, (ab, cj, is_) in expect.items():
        d = D.fromisoformat(day)
        assert (got[(1, d, "AB")], got[(1, d, "CJ")], got[(1, d, "IS")]) == (ab, cj, is_), day


def incremental(spark, rows, mark, latest=True):
    df = spark.createDataFrame(rows, "feed_id bigint, day date, series_code string, total bigint")
    marks = spark.createDataFrame([(1, mark, mark if latest else None)], "feed_id bigint, mark date, latest_loaded date")
    out = batch_deltas(df, marks).collect()
    return {(r.day, r.series_code): (r.delta, r.anchor_missing) for r in out}


def test_incremental_marks(spark):
    got = incremental(spark, edge_rows(), D(2021, 4, 4))
    assert {k: v[0] for k, v in got.items()} == {
        (D(2021, 4, 7), "AB"): 5, (D(2021, 4, 7), "CJ"): 5, (D(2021, 4, 7), "IS"): 6,
        (D(2021, 4, 8), "AB"): 10, (D(2021, 4, 8), "CJ"): 4, (D(2021, 4, 8), "IS"): 4,
    }
    assert not any(v[1] for v in got.values())
    # No reading at the mark: the first new day loads as zeros and is flagged.
    got = incremental(spark, edge_rows(), D(2021, 4, 5))
    assert {k: v[0] for k, v in got.items() if k[0] == D(2021, 4, 7)} == {
        (D(2021, 4, 7), "AB"): 0, (D(2021, 4, 7), "CJ"): 0, (D(2021, 4, 7), "IS"): 0,
    }
    assert all(v[1] for v in got.values())
    # Revisions before the mark are not reloaded; the revised anchor feeds the next day.
    got = incremental(spark, edge_rows({("2021-04-07", "AB"): 145, ("2021-04-02", "AB"): 999}), D(2021, 4, 7))
    assert {k: v[0] for k, v in got.items()} == {
        (D(2021, 4, 8), "AB"): 5, (D(2021, 4, 8), "CJ"): 4, (D(2021, 4, 8), "IS"): 4,
    }
    assert incremental(spark, edge_rows(), D(2021, 4, 8)) == {}
    assert incremental(spark, edge_rows(), D(2021, 4, 9)) == {}


def brute_force(rows):
    """Reference model: the grid built as every day times every series of a feed."""
    out = {}
    feeds = {r[0] for r in rows}
    for f in feeds:
        fr = [r for r in rows if r[0] == f]
        days = sorted({r[1] for r in fr})
        series = {r[2] for r in fr if r[2] is not None}
        val = {(r[1], r[2]): r[3] for r in fr}
        for s in series:
            prev = None
            for d in days:
                t = val.get((d, s)) or 0
                out[(f, d, s)] = 0 if prev is None else max(t - prev, 0)
                prev = t
    return out


readings_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 12),
        st.sampled_from(["a", "B", "c.d", "-", None]),
        st.one_of(st.none(), st.integers(0, 60)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(readings_strategy)
def test_matches_brute_force_and_is_order_free(spark, raw):
    seen, rows = set(), []
    for f, d, s, t in raw:
        key = (f, d, s)
        if key in seen:
            continue
        seen.add(key)
        rows.append((f, D(2021, 1, 1) + dt.timedelta(days=d), s, None if s is None else t))
    expect = brute_force(rows)
    random.Random(7).shuffle(rows)
    got = deltas(spark, rows)
    assert got == {k: v for k, v in expect.items()}
    assert all(v is not None and v >= 0 for v in got.values())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=2, max_size=15))
def test_non_decreasing_series_sums_to_last_minus_first(spark, steps):
    totals, t = [], 0
    for s in steps:
        t += s
        totals.append(t)
    rows = [(1, D(2021, 1, 1) + dt.timedelta(days=i), "S", v) for i, v in enumerate(totals)]
    got = deltas(spark, rows)
    assert sum(got.values()) == totals[-1] - totals[0]


def test_grid_reports_missing_and_null(spark):
    rows = [(1, D(2021, 1, 1), "A", 3), (1, D(2021, 1, 2), "B", None), (1, D(2021, 1, 3), "A", 4)]
    df = spark.createDataFrame(rows, "feed_id bigint, day date, series_code string, total bigint")
    g = {(r.day.day, r.series_code): (r.total, r.reported, r.prev_total) for r in dense_grid(df, ["feed_id"]).collect()}
    assert g == {
        (1, "A"): (3, True, None), (2, "A"): (0, False, 3), (3, "A"): (4, True, 0),
        (1, "B"): (0, False, None), (2, "B"): (0, False, 0), (3, "B"): (0, False, 0),
    }


def test_plan_has_no_single_partition_or_python_step(spark):
    rows = [(f, D(2021, 1, d), s, d * 3) for f in (1, 2) for d in range(1, 6) for s in ("a", "b")]
    df = spark.createDataFrame(rows, "feed_id bigint, day date, series_code string, total bigint")
    plan = cumulative_to_delta(df, ["feed_id"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_series_window_is_partitioned_by_series(spark):
    rows = [(1, D(2021, 1, d), s, d) for d in range(1, 4) for s in ("a", "b")]
    df = spark.createDataFrame(rows, "feed_id bigint, day date, series_code string, total bigint")
    plan = cumulative_to_delta(df, ["feed_id"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(feed_id" in plan and "series_code" in plan
