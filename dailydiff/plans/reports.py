"""Jobs over report-row feeds: cleaning, the full-history differences and reports on them.

Each public function takes ``(spark, folder)`` (the folder holding the input
tables) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.operators import analytics
from dailydiff.operators.grid import deltas_from_grid, dense_grid, previous_reading, reading_deltas
from dailydiff.operators.incremental import batch_days, batch_deltas, since_mark
from dailydiff.plans.tables import Tables
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import reports as rep
from dailydiff.sources.targets import feed_high_water_marks


# ---------------------------------------------------------------- building blocks

def clean_readings(t: Tables) -> DataFrame:
    """Current readings of every feed (latest revision per feed, series and day)."""
    return rep.clean_count_reports(t.count_reports)


def rows_feed_readings(t: Tables) -> DataFrame:
    """Clean readings of report-row feeds on or after each feed's start day."""
    starts = feed_src.feed_start(feed_src.rows_feeds(t.feeds))
    return rep.readings_since(clean_readings(t), starts)


def rows_feed_days(t: Tables) -> DataFrame:
    """(feed_id, day) of readable reports of report-row feeds on or after each start day."""
    starts = feed_src.feed_start(feed_src.rows_feeds(t.feeds))
    return rep.readings_since(rep.reading_days(t.count_reports), starts)


def report_grid(t: Tables) -> DataFrame:
    """The dense (feed, day, series) grid of report-row feeds with previous totals."""
    return dense_grid(rows_feed_readings(t), ["feed_id"], days=rows_feed_days(t))


def report_deltas(t: Tables) -> DataFrame:
    """Full-history differences of report-row feeds: feed_id, day, series_code, delta."""
    return deltas_from_grid(report_grid(t), ["feed_id"])


def growth_cells(t: Tables) -> DataFrame:
    """The differences of :func:`report_deltas` that can be other than 0: those of cells with a reading."""
    return reading_deltas(rows_feed_readings(t), ["feed_id"], days=rows_feed_days(t))


def rows_marks(t: Tables) -> DataFrame:
    """High-water marks of report-row feeds."""
    marks = feed_high_water_marks(t.feeds, t.doc_store, t.warehouse_rows)
    return marks.join(feed_src.rows_feeds(t.feeds).select("feed_id"), "feed_id", "left_semi")


def rows_batch(t: Tables, marks: DataFrame | None = None) -> DataFrame:
    """New days' differences of every report-row feed since its mark (``marks``: by default those of the tables).

    The marks are one row per feed; their earliest value becomes a literal filter
    on the report scan, so a daily load reads recent report data, not the history.
    """
    marks = rows_marks(t) if marks is None else marks.join(feed_src.rows_feeds(t.feeds).select("feed_id"), "feed_id", "left_semi")
    earliest = marks.agg(F.min("mark")).first()[0]
    reports = rep.reported_since(t.count_reports, earliest)
    return batch_deltas(rep.clean_count_reports(reports), marks, days=rep.reading_days(reports))


# ---------------------------------------------------------------- queries

def quarantine_bad_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose date or total cannot be read, with the reason."""
    return rep.quarantine_bad_reports(Tables(spark, folder).count_reports)


def clean_count_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One current reading per feed, series and day."""
    return clean_readings(Tables(spark, folder))


def dense_day_series_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed day paired with every feed series; missing or null readings as 0."""
    g = report_grid(Tables(spark, folder))
    return g.select("feed_id", "day", "series_code", "total", "reported")


def previous_reading_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid cell with the same series' total on the feed's previous grid day."""
    g = previous_reading(report_grid(Tables(spark, folder)))
    return g.select("feed_id", "day", "series_code", "total", "prev_day", "prev_total", "diff")


def report_deltas_full(spark: SparkSession, folder: str) -> DataFrame:
    """Non-negative day-over-day differences of every report-row series over its history."""
    return report_deltas(Tables(spark, folder))


def feed_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases per feed, with the number of series and of reporting series."""
    return analytics.feed_daily_totals_from_grid(report_grid(Tables(spark, folder)))


def weekly_series_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Differences summed per series and ISO week."""
    t = Tables(spark, folder)
    return analytics.weekly_series_deltas(growth_cells(t), rows_feed_days(t))


def rolling_7day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean difference over the seven calendar days ending on each grid day."""
    return analytics.rolling_7day_average(report_deltas(Tables(spark, folder)))


def top_series_by_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fastest-growing series of each feed."""
    return analytics.top_series_by_growth(growth_cells(Tables(spark, folder)), 10)


def series_drop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Days where a reported running total fell below the previous reported total."""
    return analytics.series_drop_events(previous_reading(report_grid(Tables(spark, folder))))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of grid days with no reading for a series, followed by a reading."""
    return analytics.reporting_gaps(report_grid(Tables(spark, folder)))


def series_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each series' differences over its feed's last 28 grid days."""
    t = Tables(spark, folder)
    deltas = report_deltas(t)
    last = analytics.last_grid_days(rows_feed_readings(t).select("feed_id", "day"), 28)
    return analytics.series_trend_fit(deltas, last)


def approx_delta_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the differences per feed."""
    return analytics.delta_quantiles(report_deltas(Tables(spark, folder)))


def approx_heavy_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series holding at least 1% of all growth across all feeds."""
    return analytics.heavy_series(growth_cells(Tables(spark, folder)), 0.01)


def approx_distinct_series_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (feed, series) pairs with a non-null reading each day.

    Clean readings are already unique per (feed, series, day), so a plain count
    per day is the exact distinct count, at the cost of a partial aggregate with
    one row per day, cheaper than a cardinality sketch and without its error.
    """
    clean = clean_readings(Tables(spark, folder))
    return clean.where(F.col("total").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("series_estimate")
    )


def revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Readings revised after first receipt: report count, first and final totals, hours between."""
    v = rep.valid_reports(Tables(spark, folder).count_reports)
    order = F.struct("reported_at", "report_id")
    agg = v.groupBy("feed_id", "series_code", "day").agg(
        F.count_distinct("report_id").alias("reports"),
        F.min_by("total", order).alias("first_total"),
        F.max_by("total", order).alias("final_total"),
        F.min("reported_at").alias("_t0"),
        F.max("reported_at").alias("_t1"),
    )
    return agg.where(F.col("reports") >= 2).select(
        "feed_id", "series_code", "day", "reports", "first_total", "final_total",
        ((F.unix_micros("_t1") - F.unix_micros("_t0")) / 3.6e9).alias("revised_after_hours"),
    )


def late_report_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: reports with a readable date, max and mean lag in hours, reports over 48 hours late."""
    r = rep.with_report_checks(rep.distinct_reports(Tables(spark, folder).count_reports))
    lag = r.where("date_ok").select(
        "feed_id", rep.lag_hours(F.col("reported_at"), F.to_date("report_date", "yyyy-MM-dd")).alias("lag")
    )
    return lag.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max("lag").alias("max_lag_hours"),
        F.avg("lag").alias("mean_lag_hours"),
        F.count_if(F.col("lag") > 48).alias("late_reports"),
    )


def report_settling_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and age in days: how many readings had been received, and how many had their final total."""
    return analytics.settling_curve(rep.valid_reports(Tables(spark, folder).count_reports), [1, 2, 3, 7, 14, 30, 60, 90])


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Reported codes without a usable column name in the mapping."""
    t = Tables(spark, folder)
    return feed_src.unmapped_codes(t.series_map, clean_readings(t))


def new_days_since_mark(spark: SparkSession, folder: str) -> DataFrame:
    """For report-row feeds: the anchor day at the mark and every later reading day."""
    t = Tables(spark, folder)
    return batch_days(rep.reading_days(t.count_reports), rows_marks(t)).select("feed_id", "day", "is_anchor")


def batch_series_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Series with a reading on some batch day: first batch day and days present."""
    t = Tables(spark, folder)
    # Readable rows have the same (series, day) pairs as the clean readings.
    b = since_mark(rep.valid_reports(t.count_reports), rows_marks(t))
    return b.groupBy("feed_id", "series_code").agg(
        F.min("day").alias("first_day"), F.count_distinct("day").alias("days_present")
    )


def reports_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """New days' differences of every report-row feed since its target's mark."""
    return rows_batch(Tables(spark, folder))
