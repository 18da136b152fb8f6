"""Laws of loading: replays change nothing, and bad input never reaches a target."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailydiff.operators.store import TargetStore
from dailydiff.plans import jobs, legacy
from dailydiff.plans.tables import Tables
from dailydiff.sources import snapshots as snap
from dailydiff.streaming.snapshots import file_marks, load_files

NOW = dt.datetime(2021, 5, 1)
DAY = dt.date


def rows(df):
    return sorted(map(repr, df.collect()))


def snapshot_tables(spark, bodies):
    """One json feed and its files, in order of arrival."""
    feeds = spark.createDataFrame([(1, "utf-8", "root", "n")], "feed_id long, encoding string, root_field string, payload_field string")
    files = [(i, 1, NOW + dt.timedelta(days=i), body.encode()) for i, body in enumerate(bodies)]
    return feeds, spark.createDataFrame(files, "snapshot_id long, feed_id long, arrived_at timestamp, body binary")


def test_replayed_stream_batch_changes_nothing(spark, small, workdir):
    t = Tables(spark, small)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    seen = []
    for _ in range(2):
        load_files(spark, t.snapshots, t.feeds, t.series_map, store, f"{workdir}/record", NOW)
        seen.append([rows(spark.read.parquet(f"{workdir}/record")), rows(store.docs()), rows(store.warehouse())])
    assert seen[0][0] and seen[0] == seen[1]


def test_a_stream_batch_holds_no_files_in_memory(spark, workdir):
    held = lambda: {n for n, r in spark.sparkContext._jsc.getPersistentRDDs().items() if r.getStorageLevel().useMemory()}
    before, during = held(), []

    class Watched(TargetStore):
        def upsert_documents(self, docs):
            during.append(held() - before)
            super().upsert_documents(docs)

    names, files = snapshot_tables(spark, ['{"root": {"2021-01-01": {"n": {"a": 1}}, "2021-01-02": {"n": {"a": 3}}}}'])
    feeds = names.selectExpr("*", "'json' format", "'documents' target_kind", "date '2021-01-01' start_date")
    load_files(spark, files, feeds, None, Watched(spark, f"{workdir}/store"), f"{workdir}/record", NOW)
    assert [r.delta for r in spark.read.parquet(f"{workdir}/record").collect()] == [2]
    assert during == [set()]


def test_a_file_without_cells_does_not_move_the_mark(spark):
    feeds, files = snapshot_tables(spark, [
        '{"root": {"2021-01-02": {"n": {}}, "2021-01-03": {"n": {}}}}',
        '{"root": {"2021-01-01": {"n": {"a": 1}}, "2021-01-02": {"n": {"a": 3}}}}',
        '{"root": {"2021-01-03": {"n": {"a": 4}}}}',
    ])
    base = spark.createDataFrame([(1, DAY(2021, 1, 1), None)], "feed_id long, mark date, latest_loaded date")
    marks = file_marks(snap.with_verdict(snap.tokenize_snapshots(files, feeds)), base)
    assert sorted((r.snapshot_id, r.mark, r.latest_loaded) for r in marks.collect()) == [
        (0, DAY(2021, 1, 1), None), (1, DAY(2021, 1, 1), None), (2, DAY(2021, 1, 2), DAY(2021, 1, 2))]


def test_bodies_that_are_not_json_or_not_storable_are_set_aside(spark):
    # Deliberately bad bodies, made up for this test: a NaN and a key that UTF-8 cannot hold.
    feeds, files = snapshot_tables(spark, [
        '{"root": {"2021-01-01": {"n": {"a": NaN}}}}',
        '{"root": {"2021-01-01": {"n": {"\\ud800": 1}}}}',
        '{"root": {"2021-01-01": {"n": {"\\u00e4": 1}}}}',
    ])
    verdict = snap.with_verdict(snap.tokenize_snapshots(files, feeds))
    assert {r.snapshot_id for r in snap.quarantine_bad_snapshots(verdict).collect()} == {0, 1}


def test_copy_batch_is_never_reused_and_bad_rows_are_set_aside_once(spark, small, workdir):
    t = Tables(spark, small)
    feed = t.warehouse_rows.first().feed_id
    high = spark.createDataFrame([(900_000, feed, DAY(2020, 3, 2), "x", 0)], t.warehouse_rows.schema)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows.unionByName(high), t.load_runs)
    before = store.warehouse().count()
    jobs.daily_load(spark, t, store, f"{workdir}/one")
    new = store.warehouse().where("copy_batch > 900000")
    assert new.count() == store.warehouse().count() - before > 0
    aside = spark.read.parquet(store.quarantine_path("reports")).count()
    assert aside > 0
    jobs.daily_load(spark, t, store, f"{workdir}/two")
    assert spark.read.parquet(store.quarantine_path("reports")).count() == aside
    runs = store.runs()
    assert runs.count() == runs.select("run_id").distinct().count()


def test_a_blank_cell_fails_the_bulk_load_and_writes_nothing(spark, workdir):
    schema = legacy.positional_schema(2)
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/target")
    spark.createDataFrame([("d,a,b",), ("2021-01-01,1,",)], "value string").coalesce(1).write.text(f"{workdir}/csv")
    with pytest.raises(Exception, match="unreadable cell in c02"):
        legacy.bulk_append_csv(spark, f"{workdir}/csv", f"{workdir}/target", schema)
    assert spark.read.schema(schema).parquet(f"{workdir}/target").count() == 0


def test_publishing_again_leaves_one_batch_in_one_place(spark, small):
    first, second = (jobs.publish_latest_batch(spark, small) for _ in range(2))
    assert first.inputFiles() != [] and rows(second) == rows(jobs.publish_latest_batch(spark, small))
    folder = lambda df: {name.rsplit("/", 1)[0] for name in df.inputFiles()}
    assert folder(first) == folder(second)


def test_loads_write_what_they_return(spark, small, workdir):
    t = Tables(spark, small)
    store = TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    loaded = jobs.load_snapshot_documents(spark, small, store)
    held = store.docs().select("feed_id", "date_for", F.explode("fields").alias("series_code", "delta"))
    assert loaded.count() > 0 and loaded.exceptAll(held.select(loaded.columns)).isEmpty()


def test_compaction_keeps_the_newest_document_of_a_day(spark):
    old = NOW - dt.timedelta(days=1)
    docs = spark.createDataFrame(
        [("a", 1, "2021-01-01", {"x": 1}, NOW), ("b", 1, "2021-01-01", {"y": None}, NOW), ("c", 1, "2021-01-01", {}, old),
         ("d", 1, None, {}, NOW), ("e", 1, None, {}, NOW), ("f", 2, "2021-01-01", {}, NOW)],
        "doc_id string, feed_id long, date_for string, fields map<string,long>, written_at timestamp")
    kept = jobs.newest_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == ["b", "d", "e", "f"]
    assert rows(jobs.newest_documents(kept)) == rows(kept)
