"""The target store: every write takes effect as a whole or not at all."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dailydiff.operators.store import TargetStore
from dailydiff.sources import targets as tg

DOCS = "doc_id string, feed_id bigint, date_for string, fields map<string,bigint>, written_at timestamp"
ROWS = "copy_batch bigint, feed_id bigint, date_for date, column_name string, delta bigint"
DAY = dt.date(2021, 4, 1)


def document(feed, day, value):
    return (f"{feed}-{day}", feed, day, {"AB": value}, dt.datetime(2021, 6, 1))


@pytest.fixture()
def store(spark, workdir):
    docs = [document(f, d, 1) for f in (1, 2, 3) for d in ("2021-03-31", "2021-04-01", "2021-04-02")] + [document(1, None, 7)]
    rows = [(f, f, DAY + dt.timedelta(n), "AB", n) for f in (4, 5) for n in range(40)] + [(9, 4, None, "AB", 5)]
    return TargetStore(spark, f"{workdir}/store").seed(spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, ROWS))


def held(store):
    docs = sorted(((r.feed_id, r.date_for, r.fields["AB"]) for r in store.docs().collect()), key=str)
    return docs, sorted((tuple(r) for r in store.warehouse().collect()), key=str)


def fail_after(rows, message="stopped here"):
    """The same rows, but the task that reads them fails."""
    return rows.withColumn("feed_id", F.when(F.col("feed_id") > 0, F.raise_error(F.lit(message)).cast("bigint")))


def test_a_write_that_fails_leaves_both_targets_whole(spark, store):
    before = held(store)
    new = spark.createDataFrame([document(1, "2021-04-01", 9)], DOCS)
    rows = spark.createDataFrame([(10, 4, DAY, "AB", 99)], ROWS)
    for write in (store.upsert_documents, store.overwrite_documents, store.append_documents):
        with pytest.raises(Exception, match="stopped here"):
            write(fail_after(new))
        assert held(store) == before
    with pytest.raises(Exception, match="stopped here"), store.together():
        store.upsert_documents(new)
        store.replace_warehouse_days(fail_after(rows))
    assert held(store) == before
    with store.together():
        store.upsert_documents(new)
        store.replace_warehouse_days(rows)
        assert held(TargetStore(spark, store.root)) == before  # others see nothing yet
    docs, warehouse = held(TargetStore(spark, store.root))
    assert (1, "2021-04-01", 9) in docs and len(docs) == len(before[0])
    assert (10, 4, DAY, "AB", 99) in warehouse and len(warehouse) == len(before[1])


def test_a_stop_at_any_point_leaves_the_old_or_the_new_contents(spark, store):
    """Cut the file that switches versions after every length that a crash may leave."""
    old = held(store)
    store.upsert_documents(spark.createDataFrame([document(2, "2021-04-01", 9)], DOCS))
    new = held(store)
    versions = f"{store.root}/versions"
    newest = max((n for n in os.listdir(versions) if n.isdigit()), key=int)
    with open(f"{versions}/{newest}", "rb") as file:
        whole = file.read()
    crc = f"{versions}/.{newest}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    for length in (0, 1, len(whole) // 2, len(whole) - 1, len(whole)):
        with open(f"{versions}/{newest}", "wb") as file:
            file.write(whole[:length])
        assert held(TargetStore(spark, store.root)) == (new if length == len(whole) else old)
    with open(f"{versions}/{newest}", "wb") as file:
        file.write(whole[:9])
    store.append_documents(spark.createDataFrame([document(3, "2021-05-01", 4)], DOCS))  # goes on after a cut version
    assert held(store)[0] == sorted([*old[0], (3, "2021-05-01", 4)], key=str)


def test_of_two_writes_at_once_the_second_fails(spark, store):
    other = TargetStore(spark, store.root)
    with pytest.raises(Exception, match="exist"), store.together():
        store.append_documents(spark.createDataFrame([document(3, "2021-05-01", 4)], DOCS))
        other.append_documents(spark.createDataFrame([document(3, "2021-05-02", 5)], DOCS))
    assert {d for f, d, _ in held(store)[0] if f == 3} == {"2021-03-31", "2021-04-01", "2021-04-02", "2021-05-02"}


def test_marks_are_kept_with_each_write(spark, store):
    feeds = spark.createDataFrame([(f, None, "documents" if f < 4 else "warehouse") for f in range(1, 7)],
                                  "feed_id bigint, start_date date, target_kind string")

    def check():
        scanned = tg.feed_high_water_marks(feeds, store.docs(), store.warehouse())
        kept = tg.marks_after(feeds, store.latest_days())
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, scanned.collect()))
        assert store.last_copy_batch() == (store.warehouse().agg(F.max("copy_batch")).first()[0] or 0)
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert "column_name" not in plan and "fields" not in plan

    check()
    store.append_warehouse(spark.createDataFrame([(12, 5, dt.date(2022, 1, 1), "AB", 1)], ROWS))
    check()
    marks = spark.createDataFrame([(4, dt.date(2021, 4, 3)), (5, None)], "feed_id bigint, mark date")
    store.replace_after_marks("warehouse", None, marks)
    check()
    assert {(r.feed_id, r.date_for) for r in store.warehouse().collect()} == {
        (4, None), (4, DAY), (4, DAY + dt.timedelta(1)), (4, DAY + dt.timedelta(2))}
    store.overwrite_documents(store.docs().where("feed_id = 1"))
    check()
    assert len(store.superseded()) >= 2 and held(store)[0]


def test_an_unreadable_stored_date_stops_the_marks(spark, store):
    store.append_documents(spark.createDataFrame([document(3, "2021/05/01", 4)], DOCS))
    assert (3, "2021/05/01", 4) in held(store)[0]
    with pytest.raises(Exception, match="unreadable date_for"):
        store.latest_days().collect()
