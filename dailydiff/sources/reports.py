"""Report rows as received (``count_reports``): quarantine, cleaning, lateness.

A report is one feed's running total for one series on one day.  Rows arrive in
rough receipt order, may be redelivered (same ``report_id``), revised later, or
carry text that is not a date or not a whole number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailydiff.functions.values import (
    parse_date_strict,
    readable_date,
    whole_number_text_ok,
    whole_number_value,
)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per ``report_id``: rows sharing an id are exact redeliveries."""
    return reports.dropDuplicates(["report_id"])


def with_report_checks(reports: DataFrame) -> DataFrame:
    """Add ``date_ok`` and ``total_ok`` flags to raw report rows."""
    return reports.withColumn("date_ok", F.coalesce(readable_date("report_date"), F.lit(False))) \
        .withColumn("total_ok", whole_number_text_ok("total"))


def quarantine_bad_reports(reports: DataFrame) -> DataFrame:
    """Report rows whose date or total cannot be read, with the reason.

    Columns: report_id, feed_id, report_date, total (both as stored), reason
    ('bad_date' wins over 'bad_total').
    """
    # Redelivered copies are identical, so only the few rejected rows need the shuffle.
    bad = with_report_checks(reports).where(~F.col("date_ok") | ~F.col("total_ok"))
    return distinct_reports(bad).select(
        "report_id",
        "feed_id",
        "report_date",
        "total",
        F.when(~F.col("date_ok"), F.lit("bad_date")).otherwise(F.lit("bad_total")).alias("reason"),
    )


def valid_reports(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable report rows, typed: feed_id, series_code (trimmed), day, total, report_id,
    reported_at, plus the ``keep`` columns as they are.

    Redeliveries are not removed here: they carry identical values, so the
    latest-revision pick below treats them as one.
    """
    checked = with_report_checks(reports)
    return checked.where(F.col("date_ok") & F.col("total_ok")).select(
        "feed_id",
        F.trim("series_code").alias("series_code"),
        parse_date_strict("report_date").alias("day"),
        whole_number_value("total").alias("total"),
        "report_id",
        "reported_at",
        *keep,
    )


def reading_days(reports: DataFrame) -> DataFrame:
    """feed_id, day of every readable report (duplicates kept).

    The same (feed, day) pairs as the clean readings, without the latest-revision
    pick, so a day index can be built from a partial aggregate of the raw rows.
    """
    return valid_reports(reports).select("feed_id", "day")


def clean_count_reports(reports: DataFrame) -> DataFrame:
    """One current reading per feed, series and day: the latest revision wins.

    The winner has the greatest ``reported_at``, ties broken by ``report_id``; its
    total may be null (a later empty revision hides an earlier number).

    The rows are hash-partitioned by (feed_id, series_code) before the pick, which
    is also the partitioning the differencing window needs, so the whole chain from
    raw reports to differences shuffles the report rows once.  Partitioning by
    series, not by feed, keeps a feed holding a large share of rows spread out.
    """
    return latest_revisions(valid_reports(reports))


def latest_revisions(valid: DataFrame) -> DataFrame:
    """The latest-revision pick of :func:`clean_count_reports` over already typed rows."""
    v = valid.repartition("feed_id", "series_code")
    latest = F.max_by(
        F.struct("total", "report_id", "reported_at"),
        F.struct("reported_at", "report_id"),
    )
    return (
        v.groupBy("feed_id", "series_code", "day")
        .agg(latest.alias("w"))
        .select(
            "feed_id",
            "series_code",
            "day",
            F.col("w.total").alias("total"),
            F.col("w.report_id").alias("report_id"),
            F.col("w.reported_at").alias("reported_at"),
        )
    )


def reported_since(reports: DataFrame, earliest) -> DataFrame:
    """Report rows whose date text is at or after ``earliest`` (a date), as a pushed-down scan filter.

    Readable dates are zero-padded ``yyyy-MM-dd``, so their text sorts like the
    date itself and every readable row on or after ``earliest`` passes; Parquet
    can then skip row groups (or date partitions) entirely before the day is parsed.
    Rows it drops are either earlier or unreadable ones that sort lower.
    """
    if earliest is None:
        return reports
    return reports.where(F.col("report_date") >= F.lit(earliest.isoformat()))


def readings_since(clean: DataFrame, starts: DataFrame) -> DataFrame:
    """Clean readings on or after each feed's start day (``starts``: feed_id, start)."""
    return clean.join(F.broadcast(starts), "feed_id").where(F.col("day") >= F.col("start")).drop("start")


def lag_hours(reported_at: Column, day: Column) -> Column:
    """Hours from the start of ``day`` (UTC midnight) to ``reported_at``."""
    return (F.unix_micros(reported_at) - F.unix_date(day).cast("bigint") * 86_400_000_000) / 3.6e9
