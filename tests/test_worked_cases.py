"""Jobs on a few hand-worked rows.  All feeds, reports and files here are made up for the tests."""

import datetime as dt
import json

import pytest
from dailydiff.operators.store import TargetStore
from dailydiff.plans import jobs, reports, snapshots, streams, targets
from dailydiff.plans.tables import Tables


def day(text):
    return dt.date.fromisoformat(f"2021-{text}")


def at(text, hour=12):
    return dt.datetime.combine(day(text), dt.time(hour))


FEEDS = [  # feed_id, format, start_date, target_kind, load_mode
    (1, "rows", None, "documents", "upsert"), (2, "rows", None, "warehouse", "append"),
    (3, "json", day("02-01"), "documents", "upsert"), (4, "json", None, "warehouse", "append"),
    (5, "rows", None, "warehouse", "append"),
]
REPORTS = [
    (1, 1, "A", "2021-01-01", "10", at("01-01")), (1, 1, "A", "2021-01-01", "10", at("01-01")),  # delivered twice
    (2, 1, "A", "2021-01-02", "15", at("01-02")), (3, 1, "B", "2021-01-02", "4", at("01-02")),
    (4, 1, "A", "2021-01-04", "30", at("01-04")), (5, 1, "A", "2021-01-03", "20", at("01-06")),  # late
    (6, 1, "A", "2021-01-04", "29", at("01-06", 13)),  # revised
    (7, 1, "A", "2021-1-5", "31", at("01-06")), (8, 1, "A", "2021-01-05", "x", at("01-06")),  # unreadable
    (9, 1, "A", "2021-01-06", None, at("01-06")),
    (10, 2, "C", "2021-01-01", "1", at("01-01")), (11, 2, "C", "2021-01-02", "3", at("01-02")),
    (12, 2, "D", "2021-01-02", "7", at("01-03")),  # late
    (13, 5, "E", "2021-03-06", "1", at("03-06")), (14, 5, "E", "2021-03-07", "2", at("03-07")),
    (15, 5, "E", "2021-01-01", "1", at("03-06")),  # months late
]
FILES = [  # the second file replaces the first under its key; the last two are not JSON
    (1, 3, "k", at("02-01"), '{"r": {"2021-02-01": {"n": {"a": 1}}}}'),
    (2, 3, "k", at("02-02"), '{"r": {"2021-02-01": {"n": {"a": 2}}, "2021-02-02": {"n": {"a": 5}}}}'),
    (3, 3, "m", at("02-03"), '{"r": {"2021-02-02": {"n": {"a": 6, "b": 1}}, "2021-02-03": {"n": null}}}'),
    (4, 3, "x", at("02-04"), "oops"), (5, 3, "y", at("02-05"), "oops"),
]
DOCUMENTS = [
    ("d1", 1, "2021-01-01", {"A": 0}, at("01-05")), ("d2", 1, "2021-01-02", {"A": 5, "B": 4}, at("01-05")),
    ("d3", 1, "2021-01-04", {"A": 15, "B": 0}, at("01-05")), ("d4", 1, None, {"A": 1}, at("01-05")),
]
ROWS = [(5, 2, day("01-02"), "col", 2), (5, 2, day("01-02"), "other", 1), (6, 5, day("03-05"), "E", 3)]
RUNS = [
    (1, 1, at("01-03"), dt.date(2020, 12, 31), None, "failed", None), (2, 1, at("01-05", 8), day("01-01"), None, "succeeded", 9),
    (3, 1, at("01-07"), day("01-05"), None, "failed", None), (4, 2, at("01-02", 20), None, None, "succeeded", 1),
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    tables = {
        "feeds": ([(i, f"f{i}", f"Feed {i}", form, "utf-8", "r", "n", start, kind, mode, at("01-01")) for i, form, start, kind, mode in FEEDS],
                  "feed_id long, feed_code string, title string, format string, encoding string, root_field string, "
                  "payload_field string, start_date date, target_kind string, load_mode string, created_at timestamp"),
        "series_map": ([(1, 1, "A", "alpha", 1, day("01-01")), (2, 2, "C", "col", 1, day("01-01")), (3, 2, "D", "col", 1, day("01-01"))],
                       "series_id long, feed_id long, code string, column_name string, position int, added_on date"),
        "count_reports": (REPORTS, "report_id long, feed_id long, series_code string, report_date string, total string, reported_at timestamp"),
        "snapshots": ([(*f[:4], f[4].encode()) for f in FILES],
                      "snapshot_id long, feed_id long, object_key string, arrived_at timestamp, body binary"),
        "doc_store": (DOCUMENTS, "doc_id string, feed_id long, date_for string, fields map<string,long>, written_at timestamp"),
        "warehouse_rows": (ROWS, "copy_batch long, feed_id long, date_for date, column_name string, delta long"),
        "load_runs": (RUNS, "run_id long, feed_id long, started_at timestamp, start_mark date, finished_at timestamp, status string, rows_loaded long"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def store(spark, tiny, workdir):
    t = Tables(spark, tiny)
    return TargetStore(spark, f"{workdir}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_new_days_and_missing_anchors(spark, tiny):
    assert found(targets.feeds_with_new_data(spark, tiny)) == [
        (1, day("01-04"), 1, True), (2, day("01-02"), 0, False), (3, day("02-01"), 1, True),
        (4, dt.date(2020, 1, 1), 0, False), (5, day("03-05"), 2, True)]
    assert found(targets.anchor_missing_feeds(spark, tiny)) == [(5, day("03-05"), day("03-06"), 2)]


def test_documents_hold_the_new_days(spark, tiny):
    (row,) = targets.deltas_as_documents(spark, tiny).collect()
    assert (row.feed_id, row.date_for, json.loads(row.document)) == (1, "2021-01-06", {"dateFor": "2021-01-06", "A": 0})


def test_snapshot_files(spark, tiny):
    (copy,) = snapshots.duplicate_snapshot_files(spark, tiny).collect()
    assert (copy.feed_id, copy.first_snapshot_id, copy.copies, copy.body_bytes) == (3, 4, 2, 4)
    assert found(snapshots.snapshot_latest_per_feed(spark, tiny)) == [
        (3, 5, 3, False, day("02-02"), False), (4, None, None, False, None, False)]


def test_first_and_last_days_of_series(spark, tiny):
    assert found(snapshots.series_first_seen(spark, tiny)) == [
        (1, "A", day("01-01"), day("01-06"), "reports"), (1, "B", day("01-02"), day("01-02"), "reports"),
        (2, "C", day("01-01"), day("01-02"), "reports"), (2, "D", day("01-02"), day("01-02"), "reports"),
        (3, "a", day("02-01"), day("02-02"), "snapshots"), (3, "b", day("02-02"), day("02-02"), "snapshots"),
        (5, "E", day("01-01"), day("03-07"), "reports")]


def test_unreadable_dates_are_counted(spark, tiny):
    assert found(snapshots.validate_date_keys(spark, tiny)) == [
        ("count_reports", 1, 9, 1, 0), ("count_reports", 2, 3, 0, 0), ("count_reports", 5, 3, 0, 0),
        ("doc_store", 1, 3, 0, 1), ("snapshots", 3, 5, 0, 0)]


def test_readings_settle_with_age(spark, tiny):
    of_feed = {r.age_days: (r.readings, r.received, r.settled) for r in reports.report_settling_curve(spark, tiny).where("feed_id = 1").collect()}
    assert of_feed == {1: (5, 4, 3), 2: (5, 4, 4)} | dict.fromkeys([3, 7, 14, 30, 60, 90], (5, 5, 5))


def test_live_counts_drop_what_earlier_weeks_left_behind(spark, tiny):
    assert found(streams.stream_report_counts_live(spark, tiny)) == [
        (1, day("01-01"), 1), (1, day("01-02"), 2), (1, day("01-03"), 1), (1, day("01-04"), 2), (1, day("01-05"), 1),
        (1, day("01-06"), 1), (2, day("01-01"), 1), (2, day("01-02"), 2), (5, day("03-06"), 1), (5, day("03-07"), 1)]


def test_raw_files_load_each_day_from_its_newest_file(spark, tiny, store):
    files = Tables(spark, tiny).snapshots.where("snapshot_id > 1").drop("object_key")
    assert found(jobs.load_landed_files(spark, tiny, files, store)) == [(3, day("02-02"), "a", 4), (3, day("02-02"), "b", 1)]
    assert store.docs().where("feed_id = 3").select("date_for", "fields").collect() == [("2021-02-02", {"a": 4, "b": 1})]
    assert {r.snapshot_id for r in spark.read.parquet(store.quarantine_path("snapshots")).collect()} == {4, 5}


def test_a_month_left_without_days_is_emptied(spark, store):
    marks = spark.createDataFrame([(5, day("03-01"))], "feed_id long, mark date")
    store.replace_after_marks("warehouse", store.warehouse().limit(0), marks)
    assert found(store.warehouse()) == sorted(ROWS[:2], key=repr)
