"""Streaming jobs: results do not depend on how the input is cut into files and batches,
nor on a stop and restart from the checkpoint."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dailydiff.operators.grid import fill_gaps
from dailydiff.operators.store import TargetStore
from dailydiff.plans import reports
from dailydiff.plans.tables import Tables
from dailydiff.streaming.reports import stream_report_deltas, take_in_batch
from dailydiff.streaming.snapshots import stream_snapshot_loads


def rows(df):
    return sorted(map(repr, df.collect()))


def split_by_time(df, col, parts, folder, name):
    """Write ``df`` as ``parts`` single-file folders in ``col`` order; return them in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/{name}_{p:02d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, dst, name, upto):
    """Link the data files of the first ``upto`` folders into the stream's source folder."""
    os.makedirs(dst, exist_ok=True)
    for p in paths[:upto]:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                target = os.path.join(dst, f"{name}-{os.path.basename(p)}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_report_stream_equals_batch_result_across_restart(spark, small, workdir):
    t = Tables(spark, small)
    parts = split_by_time(t.count_reports, "reported_at", 4, f"{workdir}/parts", "count_reports")
    src = f"{workdir}/source"
    stage(parts, src, "count_reports", 2)
    first = stream_report_deltas(spark, src, "count_reports-*", t.feeds, f"{workdir}/state")
    assert first.count() > 0
    stage(parts, src, "count_reports", 4)
    final = stream_report_deltas(spark, src, "count_reports-*", t.feeds, f"{workdir}/state")
    expect = reports.report_deltas_full(spark, small)
    assert rows(final) == rows(expect)
    # The same files consumed in one go by a fresh stream give the same table.
    again = stream_report_deltas(spark, src, "count_reports-*", t.feeds, f"{workdir}/state2", max_files_per_trigger=4)
    assert rows(again) == rows(expect)


REPORTS = "report_id bigint, feed_id bigint, series_code string, report_date string, total string, reported_at timestamp"


def plain_deltas(reports):
    """Differences of made-up reports by walking over each feed's days."""
    last = {}
    for report, feed, code, day, total, at in sorted(reports, key=lambda r: (r[5], r[0])):
        last[feed, day, code] = int(total) if total else 0
    out = []
    for feed in {k[0] for k in last}:
        days = sorted({d for f, d, _ in last if f == feed})
        for code in {c for f, _, c in last if f == feed and c is not None}:
            for before, day in zip([None, *days], days):
                grown = last.get((feed, day, code), 0) - last.get((feed, before, code), 0)
                out.append((feed, day, code, max(grown, 0) if before else 0))
    return sorted(out)


def test_batches_of_late_and_revised_reports_equal_a_walk(spark, workdir):
    feed, feeds = 7, spark.createDataFrame([(7, "rows", None)], "feed_id bigint, format string, start_date date")
    rng = random.Random(3)
    days = [str(dt.date(2021, 1, 28) + dt.timedelta(n)) for n in range(0, 70, 3)]
    made = [(i, feed, rng.choice(["AB", "IS", "ZU", None]), rng.choice(days), rng.choice(["", "3", "8", "20"]),
             dt.datetime(2021, 6, 1) + dt.timedelta(minutes=i)) for i in range(90)]
    store = TargetStore(spark, f"{workdir}/store")
    taken = []
    for part in (made[:40], made[60:75], made[60:75], made[40:60], made[75:]):  # one comes twice, one late
        take_in_batch(spark.createDataFrame(part, REPORTS), feeds, store)
        taken += part
        got = fill_gaps(store.readings().withColumnRenamed("date_for", "day"), store.reading_days().withColumnRenamed("date_for", "day"), ["feed_id"])
        assert sorted((r.feed_id, str(r.day), r.series_code, r.delta) for r in got.collect()) == plain_deltas(set(taken))


def test_a_batch_rewrites_only_the_months_around_its_reports(spark, workdir):
    feed, feeds = 7, spark.createDataFrame([(7, "rows", None)], "feed_id bigint, format string, start_date date")
    at = dt.datetime(2022, 6, 1)
    year = [(n, feed, "AB", str(dt.date(2021, 1, 1) + dt.timedelta(n)), str(n), at) for n in range(365)]
    store = TargetStore(spark, f"{workdir}/store")
    take_in_batch(spark.createDataFrame(year, REPORTS), feeds, store)
    first = set(store.readings().inputFiles())
    take_in_batch(spark.createDataFrame([(999, feed, "AB", "2021-03-31", "500", at)], REPORTS), feeds, store)
    gone = {f.split("month=")[1][:7] for f in first - set(store.readings().inputFiles())}
    assert gone == {"2021-03", "2021-04"}  # the next day is differenced from the reported one


def test_snapshot_stream_restart_equals_one_run(spark, small, workdir):
    t = Tables(spark, small)
    parts = split_by_time(t.snapshots, "arrived_at", 3, f"{workdir}/parts", "snapshots")
    src_a, src_b = f"{workdir}/a", f"{workdir}/b"
    stage(parts, src_a, "snapshots", 3)
    store_a = TargetStore(spark, f"{workdir}/store_a").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    one = stream_snapshot_loads(spark, src_a, "snapshots-*", t.feeds, t.series_map, store_a, f"{workdir}/wa")
    store_b = TargetStore(spark, f"{workdir}/store_b").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    stage(parts, src_b, "snapshots", 1)
    stream_snapshot_loads(spark, src_b, "snapshots-*", t.feeds, t.series_map, store_b, f"{workdir}/wb")
    stage(parts, src_b, "snapshots", 3)
    two = stream_snapshot_loads(spark, src_b, "snapshots-*", t.feeds, t.series_map, store_b, f"{workdir}/wb")
    assert rows(one) == rows(two)
    assert rows(store_a.docs().drop("written_at")) == rows(store_b.docs().drop("written_at"))
