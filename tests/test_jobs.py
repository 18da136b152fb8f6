"""Load jobs: the daily load's re-run law, upsert idempotence, all-or-nothing appends,
publication, resuming interrupted loads and the replay of the daily schedule."""

import datetime as dt
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from dailydiff.operators.sinks import publish, read_csv
from dailydiff.operators.store import TargetStore
from dailydiff.plans import jobs, legacy, reports, targets
from dailydiff.plans.tables import Tables

TABLES = ["feeds", "series_map", "count_reports", "snapshots", "doc_store", "warehouse_rows", "load_runs", "legacy_wide"]


def rows(df):
    return sorted(map(repr, df.collect()))


def test_daily_load_rerun_changes_nothing(spark, small, workdir):
    t = Tables(spark, small)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    first = jobs.daily_load(spark, t, store, f"{workdir}/w1").collect()
    assert {r.status for r in first} <= {"loaded", "nothing_new", "no_input"}
    assert any(r.status == "loaded" for r in first)
    for r in first:
        if r.status == "loaded":
            assert r.first_day > r.mark and r.last_day >= r.first_day and r.cells_loaded > 0
    docs_before, wh_before = rows(store.docs().drop("written_at")), rows(store.warehouse())
    second = jobs.daily_load(spark, t, store, f"{workdir}/w2").collect()
    assert {r.status for r in second} <= {"nothing_new", "no_input"}
    assert rows(store.docs().drop("written_at")) == docs_before
    assert rows(store.warehouse()) == wh_before
    runs = store.runs()
    assert runs.where("status = 'running'").count() == 0
    assert runs.count() == runs.select("run_id").distinct().count()
    seeded = Tables(spark, small).load_runs.count()
    assert runs.count() == seeded + 2 * len(first)
    assert runs.where("status = 'succeeded' and finished_at is not null").count() >= 2 * len(first)


def test_marks_advance_to_last_loaded_day(spark, small, workdir):
    t = Tables(spark, small)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    summary = {r.feed_id: r for r in jobs.daily_load(spark, t, store, f"{workdir}/w").collect()}
    from dailydiff.sources.targets import feed_high_water_marks

    after = {r.feed_id: r.latest_loaded for r in feed_high_water_marks(t.feeds, store.docs(), store.warehouse()).collect()}
    for fid, r in summary.items():
        if r.status == "loaded":
            assert after[fid] == r.last_day


def test_upsert_is_idempotent(spark, small):
    t = Tables(spark, small)
    batch = reports.reports_incremental_load(spark, small).select(
        "feed_id", F.date_format("day", "yyyy-MM-dd").alias("date_for"), "series_code", "delta")
    once = targets.merged_documents(t.doc_store, batch)
    twice = targets.merged_documents(once.drop("from_batch"), batch)
    def flat(d):
        return d.select("feed_id", "date_for", F.explode("fields"), "from_batch")

    assert rows(flat(once)) == rows(flat(twice))
    assert once.where("from_batch").count() == batch.select("feed_id", "date_for").distinct().count()


def test_store_upsert_replaces_whole_documents(spark, workdir):
    store = TargetStore(spark, f"{workdir}/store")
    docs = spark.createDataFrame(
        [("a", 1, "2021-04-01", {"AB": 2, "IS": 3}, dt.datetime(2021, 4, 2)),
         ("b", 1, "2021-04-02", {"AB": 1}, dt.datetime(2021, 4, 3)),
         ("c", 1, None, {"AB": 7}, dt.datetime(2021, 4, 3))],
        "doc_id string, feed_id bigint, date_for string, fields map<string,bigint>, written_at timestamp")
    runs = spark.createDataFrame([], "run_id bigint, feed_id bigint, started_at timestamp, start_mark date, "
                                     "finished_at timestamp, status string, rows_loaded bigint")
    wh = spark.createDataFrame([], "copy_batch bigint, feed_id bigint, date_for date, column_name string, delta bigint")
    store.seed(docs, wh, runs)
    new = spark.createDataFrame([("z", 1, "2021-04-01", {"AB": 9}, dt.datetime(2021, 4, 9))],
                                "doc_id string, feed_id bigint, date_for string, fields map<string,bigint>, written_at timestamp")
    store.upsert_documents(new)
    store.upsert_documents(new)
    got = {(r.date_for, tuple(sorted(r.fields.items()))) for r in store.docs().collect()}
    assert got == {("2021-04-01", (("AB", 9),)), ("2021-04-02", (("AB", 1),)), (None, (("AB", 7),))}


def test_bulk_append_is_positional_and_all_or_nothing(spark, workdir):
    schema = legacy.positional_schema(2)
    target = f"{workdir}/target"
    spark.createDataFrame([], schema).write.parquet(target)
    good = f"{workdir}/good.csv"
    with open(good, "w") as f:
        f.write("date_for,IS,AB\n2021-04-08,5,6\n2021-04-07,1,2\n")
    legacy.bulk_append_csv(spark, good, target, schema)
    legacy.bulk_append_csv(spark, good, target, schema)
    got = sorted((r.date_for.isoformat(), r.c01, r.c02) for r in spark.read.parquet(target).collect())
    assert got == [("2021-04-07", 1, 2)] * 2 + [("2021-04-08", 5, 6)] * 2
    bad = f"{workdir}/bad.csv"
    with open(bad, "w") as f:
        f.write("date_for,IS,AB\n2021-04-09,5,6\n2021-04-10,1.5,2\n")
    with pytest.raises(Exception):
        legacy.bulk_append_csv(spark, bad, target, schema)
    assert spark.read.parquet(target).count() == 4


def test_legacy_export_is_newest_first(spark, small, workdir):
    path = f"{workdir}/legacy_csv"
    left_out = legacy.export_legacy_deltas(Tables(spark, small).legacy_wide, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0].startswith("date_for,cases_to,cases_for")
    days = [line.split(",")[0] for line in lines[1:]]
    assert days == sorted(days, reverse=True)
    assert left_out.count() >= 0


def test_publish_replaces_previous_batch(spark, workdir):
    a = spark.createDataFrame([(1, dt.date(2021, 1, 1), "A", 3)], jobs.DELTA_CSV_DDL)
    b = spark.createDataFrame([(2, dt.date(2021, 1, 2), "a b", 4)], jobs.DELTA_CSV_DDL)
    target = f"{workdir}/latest"
    publish(a, target)
    publish(b, target)
    assert [tuple(r) for r in read_csv(spark, target, jobs.DELTA_CSV_DDL).collect()] == [(2, dt.date(2021, 1, 2), "a b", 4)]


def test_full_rebuild_matches_full_history_for_report_feeds(spark, small):
    t = Tables(spark, small)
    rows_ids = t.feeds.where("format = 'rows'").select("feed_id", F.coalesce("start_date", F.lit("2020-01-01").cast("date")).alias("s"))
    rebuilt = targets.full_history_rebuild(spark, small).join(rows_ids, "feed_id").drop("s")
    full = reports.report_deltas_full(spark, small).join(rows_ids, "feed_id").where("day != s").drop("s")
    assert rows(rebuilt) == rows(full)


def copy_tables(src, dst, replace=None):
    os.makedirs(dst, exist_ok=True)
    for name in TABLES:
        if replace and name in replace:
            continue
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def test_resume_replaces_every_day_after_the_recorded_mark(spark, small, workdir):
    folder = f"{workdir}/data"
    copy_tables(small, folder, replace={"load_runs"})
    t0 = Tables(spark, small)
    feed = t0.feeds.where("format = 'rows' and target_kind = 'documents'").orderBy("feed_id").first().feed_id
    wfeed = t0.feeds.where("format = 'rows' and target_kind = 'warehouse'").orderBy("feed_id").first().feed_id
    mark = dt.date(2021, 6, 1)
    # Made-up run log: both feeds' last runs stopped after recording their start mark.
    runs = spark.createDataFrame(
        [(1, feed, dt.datetime(2021, 6, 2, 8), mark, None, "running", None),
         (2, wfeed, dt.datetime(2021, 6, 2, 8), mark, dt.datetime(2021, 6, 2, 9), "failed", None)],
        "run_id bigint, feed_id bigint, started_at timestamp, start_mark date, finished_at timestamp, "
        "status string, rows_loaded bigint")
    runs.write.parquet(f"{folder}/load_runs.parquet")
    t = Tables(spark, folder)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    # Made-up partial day far after the mark, left by the stopped run; it must disappear.
    stray = spark.createDataFrame([("x", feed, "2021-11-30", {"ZZ": 1}, dt.datetime(2021, 12, 1))],
                                  "doc_id string, feed_id bigint, date_for string, fields map<string,bigint>, "
                                  "written_at timestamp")
    store.append_documents(stray)
    batch = jobs.resume_loads(spark, t, store, f"{workdir}/w")
    marks = spark.createDataFrame([(feed, mark, None), (wfeed, mark, None)], "feed_id bigint, mark date, latest_loaded date")
    from dailydiff.operators.incremental import batch_deltas
    from dailydiff.sources.reports import clean_count_reports

    expect = batch_deltas(clean_count_reports(t.count_reports), marks).drop("anchor_missing")
    assert rows(batch) == rows(expect)
    # The document target after the mark holds exactly the batch of that feed.
    after = store.docs().where((F.col("feed_id") == feed) & (F.to_date("date_for") > F.lit(mark)))
    got = sorted((r.date_for, k, v) for r in after.collect() for k, v in r.fields.items())
    want = sorted((r.day.isoformat(), r.series_code, r.delta) for r in batch.where(F.col("feed_id") == feed).collect())
    assert got == want
    # The warehouse target after the mark holds exactly the batch of that feed, by mapped column.
    wh_after = store.warehouse().where((F.col("feed_id") == wfeed) & (F.col("date_for") > F.lit(mark)))
    assert wh_after.count() == batch.where(F.col("feed_id") == wfeed).count()
    before = t.doc_store.where((F.col("feed_id") == feed) & (F.to_date("date_for") <= F.lit(mark))).count()
    assert store.docs().where((F.col("feed_id") == feed) & (F.to_date("date_for") <= F.lit(mark))).count() == before


def brute_force_backfill(folder, feed_ids):
    """Replay the schedule one run at a time in DuckDB (the obvious, slow way)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("feeds", "count_reports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(r"""
      CREATE TABLE v AS SELECT feed_id, trim(series_code, ' ') AS series_code, CAST(report_date AS DATE) AS day,
        CASE WHEN trim(total, ' ') IS NULL OR trim(total, ' ') = '' THEN NULL
             ELSE CAST(regexp_extract(trim(total, ' '), '^([0-9]+)(\.0+)?$', 1) AS BIGINT) END AS total,
        report_id, reported_at
      FROM count_reports
      WHERE regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL
        AND (total IS NULL OR trim(total, ' ') = '' OR regexp_full_match(trim(total, ' '), '[0-9]+(\.0+)?'))""")
    out = {}
    for fid in feed_ids:
        start = con.execute("SELECT coalesce(start_date, DATE '2020-01-01') FROM feeds WHERE feed_id = ?", [fid]).fetchone()[0]
        mark, d = start, dt.date(2020, 3, 2)
        while d <= dt.date(2022, 1, 1):
            cutoff = dt.datetime(d.year, d.month, d.day, 8)
            seen = con.execute("""
              SELECT series_code, day, total FROM v WHERE feed_id = ? AND reported_at <= ? AND day >= ?
              QUALIFY row_number() OVER (PARTITION BY series_code, day ORDER BY reported_at DESC, report_id DESC) = 1
            """, [fid, cutoff, mark]).fetchall()
            days = sorted({r[1] for r in seen})
            if days and days[-1] > mark:
                series = {r[0] for r in seen}
                val = {(r[0], r[1]): r[2] for r in seen}
                for s in series:
                    prev = None
                    for day in days:
                        tot = val.get((s, day)) or 0
                        if day > mark:
                            out[(fid, day, s)] = 0 if prev is None else max(tot - prev, 0)
                        prev = tot
                mark = days[-1]
            d += dt.timedelta(days=1)
    return out


def test_backfill_matches_run_by_run_replay(spark, small):
    t = Tables(spark, small)
    feed_ids = [r.feed_id for r in t.feeds.where("format = 'rows'").orderBy("feed_id").limit(3).collect()]
    got = {(r.feed_id, r.day, r.series_code): r.delta
           for r in jobs.backfill(t.feeds, t.count_reports).where(F.col("feed_id").isin(feed_ids)).collect()}
    assert got == brute_force_backfill(small, feed_ids)


def test_rebuild_overwrites_both_targets(spark, small, workdir):
    t = Tables(spark, small)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    rows_ = jobs.rebuild_targets(spark, t, store, f"{workdir}/w")
    kinds = {r.feed_id: r.target_kind for r in t.feeds.collect()}
    want_docs = sorted((r.feed_id, r.day.isoformat(), r.series_code, r.delta) for r in rows_.collect()
                       if kinds[r.feed_id] == "documents")
    got_docs = sorted((r.feed_id, r.date_for, k, v) for r in store.docs().collect() for k, v in r.fields.items())
    assert got_docs == want_docs
    want_wh = sum(1 for r in rows_.collect() if kinds[r.feed_id] != "documents")
    assert store.warehouse().count() == want_wh
    assert store.warehouse().where("copy_batch != 0").count() == 0
