"""Reports over the differences: daily and weekly totals, smoothing, rankings,
recording errors, gaps, trends and bounded-error summaries.

All of them are aggregates or windows keyed by (feed, series) or (feed, day), so
their shuffles spread over many keys.  Per-feed rankings, where one feed may hold
a large share of all series, are done in two stages: a partial top-k per
(feed, hash bucket of series), then the final top-k over at most k x buckets
rows per feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailydiff.functions.values import week_start

# Buckets used to pre-rank a large feed's series before its final ranking.
TOPK_BUCKETS = 64


def feed_daily_totals(grid: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per feed and grid day: new_total (sum of deltas), series in the grid, reported series."""
    g = grid.select("feed_id", "day", "series_code", "reported")
    d = deltas.select("feed_id", "day", "series_code", "delta")
    return (
        g.join(d, ["feed_id", "day", "series_code"])
        .groupBy("feed_id", "day")
        .agg(
            F.sum("delta").alias("new_total"),
            F.count(F.lit(1)).alias("series"),
            F.count_if("reported").alias("reported"),
        )
    )


def feed_daily_totals_from_grid(grid: DataFrame) -> DataFrame:
    """Same as :func:`feed_daily_totals`, from a grid that already carries prev_total."""
    delta = F.when(F.col("prev_total").isNull(), F.lit(0)).otherwise(
        F.greatest(F.col("total") - F.col("prev_total"), F.lit(0))
    )
    return grid.groupBy("feed_id", "day").agg(
        F.sum(delta).cast("bigint").alias("new_total"),
        F.count(F.lit(1)).alias("series"),
        F.count_if("reported").alias("reported"),
    )


def weekly_series_deltas(deltas: DataFrame, days: DataFrame) -> DataFrame:
    """Differences summed per feed, series and ISO week (week_start = Monday).

    ``deltas`` may leave out cells without a reading, which are 0.  A series has a row for every
    week in which its feed has ``days`` (feed_id, day; repeated ones count once).
    """
    sums = deltas.groupBy("feed_id", "series_code", week_start("day").alias("week_start")).agg(F.sum("delta").alias("weekly_delta"))
    weeks = days.distinct().groupBy("feed_id", week_start("day").alias("week_start")).agg(F.count(F.lit(1)).alias("days"))
    every = sums.select("feed_id", "series_code").distinct().join(weeks, "feed_id")
    return every.join(sums, ["feed_id", "series_code", "week_start"], "left").select(
        "feed_id", "series_code", "week_start", F.coalesce("weekly_delta", F.lit(0).cast("bigint")).alias("weekly_delta"), "days")


def rolling_7day_average(deltas: DataFrame) -> DataFrame:
    """Mean difference over the seven calendar days ending on each grid day.

    Days absent from the grid count as 0, so the sum is divided by 7 always.
    The window is a calendar range over the series' own rows.
    """
    w = Window.partitionBy("feed_id", "series_code").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return deltas.select(
        "feed_id",
        "day",
        "series_code",
        (F.sum("delta").over(w) / F.lit(7.0)).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("grid_days"),
    )


def series_growth(deltas: DataFrame) -> DataFrame:
    """feed_id, series_code, growth = sum of differences over the whole history."""
    return deltas.groupBy("feed_id", "series_code").agg(F.sum("delta").alias("growth"))


def top_series_by_growth(deltas: DataFrame, k: int = 10) -> DataFrame:
    """The k fastest-growing series of each feed, ties by series_code; rank 1..k."""
    growth = series_growth(deltas)
    order = [F.col("growth").desc(), F.col("series_code").asc()]
    bucket = F.pmod(F.xxhash64("series_code"), F.lit(TOPK_BUCKETS))
    partial_w = Window.partitionBy("feed_id", "_b").orderBy(*order)
    partial = (
        growth.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(partial_w))
        .where(F.col("_r") <= k)
        .drop("_r", "_b")
    )
    final_w = Window.partitionBy("feed_id").orderBy(*order)
    return (
        partial.withColumn("rank", F.row_number().over(final_w).cast("int"))
        .where(F.col("rank") <= k)
        .select("feed_id", "rank", "series_code", "growth")
    )


def series_drop_events(lookup: DataFrame) -> DataFrame:
    """Days where a reported running total fell below the previous day's reported total.

    A fall from a missing reading (counted as 0) is not a recording error.
    """
    return lookup.where((F.col("diff") < 0) & F.col("reported") & F.col("prev_reported")).select(
        "feed_id",
        "day",
        "series_code",
        "prev_total",
        "total",
        (F.col("prev_total") - F.col("total")).alias("drop"),
    )


def reporting_gaps(grid: DataFrame) -> DataFrame:
    """Runs of grid days without a reading, after the series' first reading, that end in a reading.

    Consecutive means consecutive in the feed's grid order.  Each unreported cell
    is tagged with the count of reported cells before it (a gaps-and-islands
    grouping), so one window pass finds every run.
    """
    w = Window.partitionBy("feed_id", "series_code").orderBy("day")
    tagged = grid.select(
        "feed_id",
        "series_code",
        "day",
        "reported",
        F.sum(F.col("reported").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_seen"),
        F.lead("day").over(w).alias("_next_day"),
        F.lead("reported").over(w).alias("_next_reported"),
    )
    gaps = tagged.where(~F.col("reported") & (F.col("_seen") > 0))
    return (
        gaps.groupBy("feed_id", "series_code", "_seen")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count(F.lit(1)).alias("gap_days"),
            F.max_by("_next_day", "day").alias("resume_day"),
            F.max_by("_next_reported", "day").alias("_resumes"),
        )
        .where(F.coalesce(F.col("_resumes"), F.lit(False)))
        .select("feed_id", "series_code", "gap_start", "gap_end", "gap_days", "resume_day")
    )


def series_trend_fit(deltas: DataFrame, last_days: DataFrame) -> DataFrame:
    """Least-squares line through each series' differences over its feed's last grid days.

    ``last_days``: feed_id, day, x (days since the first of the window).
    """
    pts = deltas.join(F.broadcast(last_days), ["feed_id", "day"]).select(
        "feed_id", "series_code", F.col("x").cast("double").alias("x"), F.col("delta").cast("double").alias("y")
    )
    fit = pts.groupBy("feed_id", "series_code").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    return fit.select(
        "feed_id",
        "series_code",
        "points",
        "slope",
        F.when(F.col("slope").isNotNull(), F.col("intercept")).alias("intercept"),
        F.when(F.col("slope").isNotNull() & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    )


def last_grid_days(days: DataFrame, n: int = 28) -> DataFrame:
    """feed_id, day, x for each feed's last ``n`` distinct days (x counts from the first of them)."""
    w = Window.partitionBy("feed_id").orderBy(F.col("day").desc())
    last = days.select("feed_id", "day").distinct().withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    first = Window.partitionBy("feed_id")
    return last.select("feed_id", "day", F.datediff("day", F.min("day").over(first)).alias("x"))


def delta_quantiles(deltas: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed: exact cell count and approximate p50/p90/p99 of the differences.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no feed's
    values are gathered in one place; rank error is at most cells / accuracy.
    """
    q = F.percentile_approx("delta", [0.5, 0.9, 0.99], accuracy)
    return deltas.groupBy("feed_id").agg(F.count(F.lit(1)).alias("cells"), q.alias("q")).select(
        "feed_id", "cells", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_series(deltas: DataFrame, share: float = 0.01) -> DataFrame:
    """Series whose total growth is at least ``share`` of all growth.

    Growth per series is an exact partial aggregate (its size is the number of
    series, not of cells), so the estimate equals the true growth.
    """
    growth = series_growth(deltas)
    total = growth.agg(F.sum("growth")).scalar()
    return growth.where(F.col("growth") >= F.lit(share) * total).select(
        "feed_id", "series_code", F.col("growth").alias("growth_estimate")
    )


def settling_curve(valid: DataFrame, ages: Sequence[int]) -> DataFrame:
    """How complete and final readings are when their day is so many days old.

    ``valid`` holds typed reports (see :func:`dailydiff.sources.reports.valid_reports`).  A report
    is known at an age when it came before the end (UTC) of the day that many days after its own.
    Readings without a final total are left out.

    Columns: feed_id, age_days, readings, received (some report known), settled (the latest known
    report has the final total).
    """
    order = F.struct("reported_at", "report_id")
    received = F.unix_micros("reported_at")

    def end(age: int) -> Column:
        return (F.unix_date("day").cast("bigint") + age + 1) * 86_400_000_000

    readings = valid.groupBy("feed_id", "series_code", "day").agg(
        F.max_by("total", order).alias("final"), F.min(received).alias("first"),
        *[F.max_by("total", F.when(received < end(age), order)).alias(f"at_{age}") for age in ages],
    ).where(F.col("final").isNotNull())
    per_feed = readings.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.struct(F.lit(age).alias("age_days"), F.count_if(F.col("first") < end(age)).alias("received"),
                   F.count_if(F.col(f"at_{age}") == F.col("final")).alias("settled")).alias(f"at_{age}") for age in ages])
    return per_feed.select("feed_id", "readings", F.explode(F.array(*[f"at_{age}" for age in ages])).alias("at")).select(
        "feed_id", "at.age_days", "readings", "at.received", "at.settled")
