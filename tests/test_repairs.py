"""Repairs change the targets once, and only what they report."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailydiff.operators.store import TargetStore
from dailydiff.plans import jobs, repairs, reports, targets
from dailydiff.plans.tables import Tables


@pytest.fixture()
def t(spark, small):
    return Tables(spark, small)


@pytest.fixture()
def store(spark, t, workdir):
    return TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows)


def counted(df):
    return collections.Counter(str(tuple(r)) for r in df.collect())


def test_undo_takes_out_what_it_says_and_only_once(spark, t, store, workdir):
    before = counted(store.docs().drop("fields")) + counted(store.warehouse())
    rows = repairs.undo_loads(t.feeds, store, t.load_runs, f"{workdir}/once").collect()
    after = counted(store.docs().drop("fields")) + counted(store.warehouse())
    assert not after - before and (before - after).total() == sum(r.entries_removed for r in rows) > 0
    again = repairs.undo_loads(t.feeds, store, t.load_runs, f"{workdir}/twice").collect()
    assert all(r.entries_removed == 0 and r.first_day is None for r in again)
    key = lambda r: (r.feed_id, r.run_id, r.next_mark)
    assert sorted(map(key, again)) == sorted(map(key, rows))


def test_missing_days_are_loaded_once_and_stored_ones_stay(spark, t, store, workdir):
    hole = dt.date(2021, 3, 1)
    store.overwrite_documents(store.docs().where(F.col("date_for").isNull() | (F.substring("date_for", 1, 7) != "2021-03")))
    store.overwrite_warehouse(store.warehouse().where(F.col("date_for").isNull() | (F.trunc("date_for", "month") != F.lit(hole))))
    before = counted(store.docs().drop("fields")) + counted(store.warehouse())
    marks = sorted(map(tuple, store.latest_days().collect()))
    cells = repairs.fill_missing_days(t, store, f"{workdir}/once")
    assert cells.where(F.trunc("day", "month") == F.lit(hole)).select("feed_id").distinct().count() > 2
    after = counted(store.docs().drop("fields")) + counted(store.warehouse())
    assert not before - after and sorted(map(tuple, store.latest_days().collect())) == marks
    latest = store.latest_days().join(t.feeds, ["feed_id", "target_kind"]).select("feed_id", "latest_loaded")
    rebuilt = targets.full_history_rebuild(spark, t.folder).join(latest, "feed_id").where("day <= latest_loaded").select("feed_id", "day")
    assert rebuilt.join(repairs.own_entries(t.feeds, store), ["feed_id", "day"], "left_anti").isEmpty()
    assert repairs.fill_missing_days(t, store, f"{workdir}/twice").isEmpty()


def test_warehouse_rows_after_repair(spark):
    day = dt.date(2021, 4, 1)
    series = spark.createDataFrame(
        [(1, 1, "A", "old", day), (2, 1, "A", " alpha ", dt.date(2021, 5, 1)), (3, 1, "B", "beta", day), (4, 1, "C", "beta", day)],
        "series_id long, feed_id long, code string, column_name string, added_on date").withColumn("position", F.lit(1))
    rows = [(1, 1, day, "A", 5), (1, 1, None, "A ", 5), (1, 1, day, "beta", 2), (1, 1, day, "beta", 2), (1, 1, day, "beta", 2),
            (2, 1, day, "old", 3), (2, 1, None, "x", 4), (2, 1, dt.date(2021, 4, 2), "x", 4)]
    table = spark.createDataFrame(rows, "copy_batch long, feed_id long, date_for date, column_name string, delta long")
    got = {tuple(r)[1:] for r in repairs.repaired_rows(series, table).select(
        "feed_id", "copy_batch", "date_for", "column_name", "delta", "found", "kept").collect()}
    # Batch 1 has as many rows found twice as three times, so it was copied twice.
    assert got == {(1, day, "alpha", 5, 2, 1), (1, day, "beta", 2, 3, 2), (2, day, "alpha", 3, 1, 1), (2, None, "x", 4, 1, 1),
                   (2, dt.date(2021, 4, 2), "x", 4, 1, 1)}


def test_current_versions_are_the_clean_readings(spark, small):
    history = repairs.reading_version_history(spark, small)
    current = history.where("valid_to is null").select("feed_id", "day", "series_code", "total")
    clean = reports.clean_count_reports(spark, small).join(Tables(spark, small).feeds.where("format = 'rows'"), "feed_id", "left_semi")
    assert counted(clean.select(*current.columns).exceptAll(current)) == {} and history.where("valid_to is not null").count() > 0
    at = lambda m: dt.datetime(2021, 4, 1, 8, m)
    day = dt.date(2021, 4, 1)
    said = [(5, None), (5, None), (7, None), (None, None), (None, None), (5, None)]
    table = spark.createDataFrame([(1, day, "A", total, at(n), n) for n, (total, _) in enumerate(said)],
                                  "feed_id long, day date, series_code string, total long, at timestamp, source_id long")
    got = [tuple(r)[3:] for r in repairs.reading_versions(table).orderBy("valid_from").collect()]
    assert got == [(0, 5, at(0), at(2), 2), (2, 7, at(2), at(3), 1), (3, None, at(3), at(5), 2), (5, 5, at(5), None, 1)]


def test_loads_of_one_kind_of_feed_write_what_they_return(spark, t, workdir):
    """Loads of one kind of feed into a store of the caller's."""
    empty = lambda name: TargetStore(spark, f"{workdir}/{name}").seed(t.doc_store.limit(0), t.warehouse_rows.limit(0))
    docs = empty("documents")
    cells = jobs.load_snapshot_documents(spark, t.folder, docs)
    held = docs.docs().select("feed_id", "date_for", F.explode("fields").alias("series_code", "delta"))
    assert counted(cells) == counted(held) and not cells.isEmpty()
    rows = empty("rows")
    cells = jobs.load_snapshot_rows(spark, t.folder, rows)
    assert counted(cells.select("feed_id", "date_for", "column_name", "delta")) == counted(
        rows.warehouse().select("feed_id", "date_for", "column_name", "delta"))
    both = empty("reports")
    cells = jobs.load_reports(spark, t.folder, both)
    assert cells.agg(F.sum("delta")).first()[0] == (
        (both.warehouse().agg(F.sum("delta")).first()[0] or 0)
        + (both.docs().select(F.explode("fields").alias("k", "v")).agg(F.sum("v")).first()[0] or 0))
    assert counted(jobs.quarantine_reports(spark, t.folder).select("report_id")) == counted(
        reports.quarantine_bad_reports(spark, t.folder).select("report_id"))
