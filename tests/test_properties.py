"""Laws of the incremental load and the bounded-error summaries."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from dailydiff.operators.grid import cumulative_to_delta
from dailydiff.operators.incremental import batch_deltas
from dailydiff.plans import reports

D = dt.date


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), min_size=3, max_size=3), min_size=3, max_size=10),
    st.lists(st.integers(1, 9), min_size=1, max_size=4),
)
def test_split_runs_equal_one_full_load(spark, steps, cuts):
    # Three series reported on every day with non-decreasing totals (an unrevised feed).
    totals, run = [], [0, 0, 0]
    for day_steps in steps:
        run = [a + b for a, b in zip(run, day_steps)]
        totals.append(list(run))
    days = [D(2021, 1, 1) + dt.timedelta(days=i) for i in range(len(totals))]
    rows = [(1, d, s, t[i]) for d, t in zip(days, totals) for i, s in enumerate(["a", "b", "c"])]
    df = spark.createDataFrame(rows, "feed_id bigint, day date, series_code string, total bigint")
    full = {(r.day, r.series_code): r.delta for r in cumulative_to_delta(df, ["feed_id"]).collect()
            if r.day != days[0]}
    loaded, mark = {}, days[0]
    for c in sorted(set(min(c, len(days) - 1) for c in cuts)) + [len(days) - 1]:
        upto = days[c]
        seen = df.where(df.day <= upto)
        marks = spark.createDataFrame([(1, mark, mark)], "feed_id bigint, mark date, latest_loaded date")
        for r in batch_deltas(seen, marks).collect():
            assert (r.day, r.series_code) not in loaded
            loaded[(r.day, r.series_code)] = r.delta
        mark = max(mark, upto)
    assert loaded == full


def exact_deltas(folder):
    from compare import duck
    from dailydiff.plans.reports_sql import REPORT_DELTAS_FULL_SQL

    return duck(folder).sql(REPORT_DELTAS_FULL_SQL).fetchall()


def test_quantiles_within_rank_bounds(spark, small):
    rows = exact_deltas(small)
    by_feed = {}
    for f, _, _, v in rows:
        by_feed.setdefault(f, []).append(v)
    got = {r.feed_id: r for r in reports.approx_delta_quantiles(spark, small).collect()}
    assert set(got) == set(by_feed)
    for f, vals in by_feed.items():
        vals.sort()
        n = len(vals)
        assert got[f].cells == n
        for q, v in ((0.5, got[f].p50), (0.9, got[f].p90), (0.99, got[f].p99)):
            assert v in vals
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (f, q)


def test_heavy_series_bounds(spark, small):
    rows = exact_deltas(small)
    growth = {}
    for f, _, s, v in rows:
        growth[(f, s)] = growth.get((f, s), 0) + v
    g = sum(growth.values())
    got = {(r.feed_id, r.series_code): r.growth_estimate for r in reports.approx_heavy_series(spark, small).collect()}
    for key, v in growth.items():
        if v >= 0.01 * g:
            assert key in got
    for key, est in got.items():
        assert growth[key] >= 0.005 * g
        assert growth[key] <= est <= growth[key] + 0.005 * g
