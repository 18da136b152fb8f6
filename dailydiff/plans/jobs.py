"""End-to-end load jobs: the scheduled daily load, resuming interrupted loads,
exports, publication and replaying the daily schedule over the whole history.

Each job computes its batch lazily, materializes it once in the checkpoint folder
(cutting lineage, so a lost executor recomputes from that table and not from the
raw inputs), then writes targets with set-based Spark writers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.functions.values import DEFAULT_START
from dailydiff.operators.grid import cumulative_to_delta
from dailydiff.operators.incremental import batch_deltas
from dailydiff.operators.intake import take_in_reports
from dailydiff.operators.sinks import documents_from_batch, publish, read_csv, write_csv
from dailydiff.operators.store import TargetStore
from dailydiff.plans import reports as rp
from dailydiff.plans import snapshots as sp
from dailydiff.plans.tables import Tables
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import reports as rep
from dailydiff.sources import snapshots as snap
from dailydiff.sources import targets as tg
from dailydiff.session import checkpoint_root, scratch_path

DELTA_CSV_DDL = "feed_id bigint, day date, series_code string, delta bigint"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (a lineage cut that survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- batches of all feeds

def all_feed_batches(t: Tables, marks: DataFrame) -> DataFrame:
    """The next batch of every feed: feed_id, day, series_code, delta, anchor_missing.

    JSON feeds difference their run file, report-row feeds their clean readings,
    each from its own mark (``marks``: feed_id, mark, latest_loaded).
    """
    reports = rep.reported_since(t.count_reports, marks.agg(F.min("mark")).first()[0])
    v = sp.verdict(t)
    json_ids = feed_src.json_feeds(t.feeds).select("feed_id")
    rows_ids = feed_src.rows_feeds(t.feeds).select("feed_id")
    json_readings = sp.run_file_readings(t, v).select("feed_id", "day", "series_code", "total").join(
        json_ids, "feed_id", "left_semi"
    )
    rows_readings = rep.clean_count_reports(reports).select("feed_id", "day", "series_code", "total").join(
        rows_ids, "feed_id", "left_semi"
    )
    days = json_readings.select("feed_id", "day").unionByName(
        rep.reading_days(reports).join(rows_ids, "feed_id", "left_semi")
    )
    return batch_deltas(json_readings.unionByName(rows_readings), marks, days=days)


def input_presence(t: Tables, store: TargetStore) -> DataFrame:
    """feed_id, has_input: a usable snapshot (json feeds) or a valid reading (report feeds) exists."""
    v = sp.verdict(t)
    json_in = v.where("usable").select("feed_id").distinct()
    valid = store.ledger().where("first_readings > 0") if store.has_ledger() else rep.valid_reports(t.count_reports)
    rows_in = valid.select("feed_id").distinct()
    present = json_in.join(feed_src.json_feeds(t.feeds).select("feed_id"), "feed_id", "left_semi").unionByName(
        rows_in.join(feed_src.rows_feeds(t.feeds).select("feed_id"), "feed_id", "left_semi")
    ).distinct()
    return t.feeds.select("feed_id").join(present.withColumn("has_input", F.lit(True)), "feed_id", "left").select(
        "feed_id", F.coalesce("has_input", F.lit(False)).alias("has_input")
    )


def load_summary(feeds: DataFrame, marks: DataFrame, batch: DataFrame, presence: DataFrame,
                 batch_days: DataFrame) -> DataFrame:
    """One row per feed: mark, loaded span, counts, anchor_missing and status."""
    loaded = batch.groupBy("feed_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_loaded"),
        F.count(F.lit(1)).alias("cells_loaded"),
    )
    anchor = batch_days.join(F.broadcast(marks.select("feed_id", "mark")), "feed_id").groupBy("feed_id").agg(
        F.max((F.col("day") == F.col("mark")).cast("int")).alias("has_anchor")
    )
    cells = F.coalesce("cells_loaded", F.lit(0).cast("bigint"))
    return (
        feeds.select("feed_id")
        .join(marks.select("feed_id", "mark", "latest_loaded"), "feed_id", "left")
        .join(loaded, "feed_id", "left")
        .join(anchor, "feed_id", "left")
        .join(presence, "feed_id", "left")
        .select(
            "feed_id",
            "mark",
            "first_day",
            "last_day",
            F.coalesce("days_loaded", F.lit(0).cast("bigint")).alias("days_loaded"),
            cells.alias("cells_loaded"),
            (F.col("latest_loaded").isNotNull() & ~F.coalesce(F.col("has_anchor") == 1, F.lit(False))).alias(
                "anchor_missing"
            ),
            F.when(~F.coalesce("has_input", F.lit(False)), F.lit("no_input"))
            .when(cells > 0, F.lit("loaded"))
            .otherwise(F.lit("nothing_new"))
            .alias("status"),
        )
    )


def write_batch(store: TargetStore, feeds: DataFrame, series_map: DataFrame, batch: DataFrame,
                written_at: dt.datetime, copy_batch: int) -> None:
    """Write each feed's batch to its own target by its load mode, all at once; skip empty writes."""
    with store.together():
        _write_batch(store, feeds, series_map, batch, written_at, copy_batch)


def _write_batch(store: TargetStore, feeds: DataFrame, series_map: DataFrame, batch: DataFrame,
                 written_at: dt.datetime, copy_batch: int) -> None:
    kinds = F.broadcast(feeds.select("feed_id", "target_kind", "load_mode"))
    b = batch.join(kinds, "feed_id")
    docs = b.where(F.col("target_kind") == "documents")
    if not docs.isEmpty():
        upserts = documents_from_batch(docs.where(F.col("load_mode") != "append"), written_at)
        appends = documents_from_batch(docs.where(F.col("load_mode") == "append"), written_at)
        store.upsert_documents(upserts)
        if not appends.isEmpty():
            store.append_documents(appends)
    wh = b.where(F.col("target_kind") != "documents")
    if not wh.isEmpty():
        named = sp.with_column_names(wh, series_map).select(
            F.lit(copy_batch).cast("bigint").alias("copy_batch"),
            "feed_id",
            F.col("day").alias("date_for"),
            "column_name",
            "column_position",
            "delta",
            "load_mode",
        )
        store.append_warehouse(named.where(F.col("load_mode") != "upsert"))
        upserts = named.where(F.col("load_mode") == "upsert")
        if not upserts.isEmpty():
            store.replace_warehouse_days(upserts)


def run_rows(feeds: DataFrame, marks: DataFrame, started_at: dt.datetime, first_run_id: int,
             status: str, finished_at: dt.datetime | None, loaded: DataFrame | None) -> DataFrame:
    """load_runs rows, one per feed, numbered from ``first_run_id`` in feed order."""
    base = feeds.select("feed_id").join(marks.select("feed_id", "latest_loaded"), "feed_id", "left")
    if loaded is not None:
        base = base.join(loaded, "feed_id", "left")
    else:
        base = base.withColumn("cells_loaded", F.lit(None).cast("bigint"))
    return base.select(
        (F.lit(first_run_id) + F.row_number().over(Window.orderBy("feed_id")) - 1).cast("bigint").alias("run_id"),
        "feed_id",
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.col("latest_loaded").alias("start_mark"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        F.lit(status).alias("status"),
        F.coalesce("cells_loaded", F.lit(0).cast("bigint")).alias("rows_loaded")
        if status == "succeeded" else F.lit(None).cast("bigint").alias("rows_loaded"),
    )


def daily_load(spark: SparkSession, t: Tables, store: TargetStore, work: str,
               now: dt.datetime | None = None) -> DataFrame:
    """Run the scheduled load of every feed against ``store`` and return the per-feed summary.

    Steps: read every feed's mark from its target; log a 'running' row per feed
    with that start mark before writing; difference the new days and materialize
    the batch; quarantine rejected snapshots and report rows; write each feed's
    batch by its load mode (skipping empty writes); log a 'succeeded' row per feed.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marks = materialize(tg.marks_after(t.feeds, store.latest_days()), f"{work}/marks")
    last_run = store.runs().agg(F.max("run_id")).first()[0] or 0
    copy_batch = store.last_copy_batch() + 1
    store.append_runs(run_rows(t.feeds, marks, now, last_run + 1, "running", None, None))

    batch = materialize(all_feed_batches(t, marks), f"{work}/batch")
    v = sp.verdict(t)
    store.quarantine("snapshots", snap.quarantine_bad_snapshots(v).join(
        t.snapshots.select("snapshot_id", "body"), "snapshot_id").withColumn("quarantined_at", F.lit(now)), "snapshot_id")
    store.quarantine("reports", rep.quarantine_bad_reports(_new_reports(t, store)).withColumn("quarantined_at", F.lit(now)), "report_id")

    json_days = snap.snapshot_days(v).where(F.col("payload_kind") == "object").join(
        F.broadcast(snap.run_files(v)), ["feed_id", "snapshot_id"], "left_semi").select("feed_id", "day")
    recent = rep.reported_since(t.count_reports, marks.agg(F.min("mark")).first()[0])
    rows_days = rep.reading_days(recent).join(
        feed_src.rows_feeds(t.feeds).select("feed_id"), "feed_id", "left_semi")
    days = json_days.unionByName(rows_days).join(F.broadcast(marks.select("feed_id", "mark")), "feed_id") \
        .where(F.col("day") >= F.col("mark")).select("feed_id", "day").distinct()
    summary = materialize(
        load_summary(t.feeds, marks, batch, input_presence(t, store), days), f"{work}/summary"
    )

    write_batch(store, t.feeds, t.series_map, batch.drop("anchor_missing"), now, copy_batch)
    loaded = summary.select("feed_id", "cells_loaded")
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.append_runs(run_rows(t.feeds, marks, now, last_run + 1, "succeeded", finished, loaded))
    return summary


def daily_load_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled load of every feed into a working copy of the targets; the per-feed summary."""
    t = Tables(spark, folder)
    work = scratch_path(spark, "daily_load")
    store = TargetStore(spark, f"{work}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    return daily_load(spark, t, store, work)


def rebuild_targets(spark: SparkSession, t: Tables, store: TargetStore, work: str) -> DataFrame:
    """Overwrite both targets with every feed's rebuilt history; return the rebuilt rows.

    Documents: one per feed and day; warehouse: rows under the mapped column names.
    """
    from dailydiff.plans import targets as tp

    rows = materialize(tp.full_history_rebuild(spark, t.folder), f"{work}/rebuild")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    kinds = t.feeds.select("feed_id", "target_kind")
    docs = rows.join(kinds.where(F.col("target_kind") == "documents"), "feed_id", "left_semi")
    wh = rows.join(kinds.where(F.col("target_kind") != "documents"), "feed_id", "left_semi")
    with store.together():
        store.overwrite_documents(documents_from_batch(docs, now))
        store.overwrite_warehouse(
            sp.with_column_names(wh, t.series_map).select(
                F.lit(0).cast("bigint").alias("copy_batch"), "feed_id", F.col("day").alias("date_for"),
                "column_name", "delta",
            )
        )
    return rows


# ---------------------------------------------------------------- loads of one kind of feed

def _working_store(spark: SparkSession, t: Tables, name: str, feeds: DataFrame | None = None, documents: bool = True,
                   warehouse: bool = True) -> tuple[TargetStore, str]:
    """A working copy of the targets that a job writes, and a folder for intermediate tables.

    ``feeds`` leaves out what the targets hold of others.
    """
    work = scratch_path(spark, name)
    of = lambda table: table if feeds is None else table.join(F.broadcast(feeds.select("feed_id")), "feed_id", "left_semi")
    return TargetStore(spark, f"{work}/store").seed(
        of(t.doc_store) if documents else None, of(t.warehouse_rows) if warehouse else None), work


def _load(spark: SparkSession, t: Tables, store: TargetStore, work: str, batch: DataFrame,
          feeds: DataFrame | None = None) -> DataFrame:
    """Write a batch (feed_id, day, series_code, delta) into its feeds' targets and return it.

    ``feeds`` replaces the feed settings where a load has modes of its own.
    """
    batch = materialize(batch, f"{work}/batch")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    write_batch(store, t.feeds if feeds is None else feeds, t.series_map, batch.select("feed_id", "day", "series_code", "delta"),
                now, store.last_copy_batch() + 1)
    return batch


def _marks(t: Tables, store: TargetStore, work: str) -> DataFrame:
    return materialize(tg.marks_after(t.feeds, store.latest_days()), f"{work}/marks")


def _new_reports(t: Tables, store: TargetStore) -> DataFrame:
    """Reports not checked before, where the store keeps a ledger of them; else all."""
    return take_in_reports(t.count_reports, store) if store.has_ledger() else t.count_reports


def report_intake_ledger(spark: SparkSession, folder: str, store: TargetStore | None = None) -> DataFrame:
    """Enter all reports not seen before into the ledger of ``store``; the ledger by feed and day of receipt.

    Loads into a store with a ledger check only reports that are new to it.
    """
    store = store or TargetStore(spark, f"{scratch_path(spark, 'intake')}/store")
    take_in_reports(Tables(spark, folder).count_reports, store)
    return store.ledger().withColumnRenamed("date_for", "receipt_day").drop("received_until")


def set_aside_snapshots(spark: SparkSession, t: Tables, store: TargetStore) -> DataFrame:
    """Write unusable snapshot files with their bodies to quarantine; return the list of them."""
    bad = snap.quarantine_bad_snapshots(sp.verdict(t))
    store.quarantine("snapshots", bad.join(t.snapshots.select("snapshot_id", "body"), "snapshot_id"), "snapshot_id")
    return spark.read.parquet(store.quarantine_path("snapshots")).select(*bad.columns)


def load_snapshot_documents(spark: SparkSession, folder: str, store: TargetStore | None = None) -> DataFrame:
    """Upsert the new days of json feeds with a document target; the loaded cells."""
    t = Tables(spark, folder)
    copy, work = _working_store(
        spark, t, "snapshot_documents", feed_src.json_feeds(t.feeds), warehouse=False) if store is None else (store, scratch_path(spark, "batch"))
    set_aside_snapshots(spark, t, copy)
    batch = _load(spark, t, copy, work, sp.json_batch(t, "documents", marks=_marks(t, copy, work)))
    return batch.select("feed_id", F.date_format("day", "yyyy-MM-dd").alias("date_for"), "series_code", "delta")


def load_snapshot_rows(spark: SparkSession, folder: str, store: TargetStore | None = None) -> DataFrame:
    """Append the new days of json feeds with a warehouse target under mapped column names; the loaded cells."""
    t = Tables(spark, folder)
    copy, work = _working_store(
        spark, t, "snapshot_rows", feed_src.json_feeds(t.feeds), documents=False) if store is None else (store, scratch_path(spark, "batch"))
    set_aside_snapshots(spark, t, copy)
    batch = sp.with_column_names(_load(spark, t, copy, work, sp.json_batch(t, "warehouse", marks=_marks(t, copy, work))), t.series_map)
    return batch.select("feed_id", F.col("day").alias("date_for"), "series_code", "column_name", "delta")


def load_reports(spark: SparkSession, folder: str, store: TargetStore | None = None) -> DataFrame:
    """Load the new days of report-row feeds into their targets by their load mode; the loaded cells."""
    t = Tables(spark, folder)
    copy, work = _working_store(
        spark, t, "reports", feed_src.rows_feeds(t.feeds)) if store is None else (store, scratch_path(spark, "batch"))
    copy.quarantine("reports", rep.quarantine_bad_reports(_new_reports(t, copy)), "report_id")
    return _load(spark, t, copy, work, rp.rows_batch(t, _marks(t, copy, work)))


def load_landed_files(spark: SparkSession, folder: str, files: DataFrame, store: TargetStore | None = None) -> DataFrame:
    """Load every json feed from all its raw ``files`` in one run; the loaded cells.

    ``files`` has snapshot_id, feed_id, arrived_at and body.  A day's payload comes from the newest
    usable file that has it, so files may each hold a part of the history.  Documents are
    upserted, warehouse rows appended.
    """
    t = Tables(spark, folder)
    copy, work = _working_store(
        spark, t, "landed_files", feed_src.json_feeds(t.feeds)) if store is None else (store, scratch_path(spark, "batch"))
    feeds = feed_src.json_feeds(t.feeds)
    files = files.join(feeds.select("feed_id"), "feed_id", "left_semi")
    v = materialize(snap.with_verdict(snap.tokenize_snapshots(files, feeds)), f"{work}/verdict")
    copy.quarantine("snapshots", snap.quarantine_bad_snapshots(v).join(files.select("snapshot_id", "body"), "snapshot_id"), "snapshot_id")

    newest = snap.snapshot_days(v).where(F.col("payload_kind") == "object").groupBy("feed_id", "day").agg(
        F.max_by("snapshot_id", F.struct("arrived_at", "snapshot_id")).alias("snapshot_id"))
    readings = snap.flatten_snapshot_payloads(v).join(newest, ["feed_id", "day", "snapshot_id"], "left_semi")
    marks = tg.marks_after(feeds, copy.latest_days())
    modes = feeds.withColumn("load_mode", F.when(F.col("target_kind") == "documents", "upsert").otherwise("append"))
    return _load(spark, t, copy, work, batch_deltas(readings, marks).drop("anchor_missing"), modes)


def rebuild_all_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite every feed's target with its rebuilt history; the rebuilt rows."""
    t = Tables(spark, folder)
    work = scratch_path(spark, "rebuild")  # nothing of the former contents stays, so none is copied
    store = TargetStore(spark, f"{work}/store")
    return rebuild_targets(spark, t, store, work)


def merge_snapshot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the snapshot batch into the document target; what the target holds afterwards."""
    t = Tables(spark, folder)
    store, _ = _working_store(spark, t, "merge", warehouse=False)
    new = load_snapshot_documents(spark, folder, store).select("feed_id", "date_for").distinct().withColumn("_new", F.lit(True))
    return store.docs().select("feed_id", "date_for", F.explode("fields").alias("code", "delta")).join(
        new, ["feed_id", "date_for"], "left").select(
        "feed_id", "date_for", "code", "delta", F.coalesce("_new", F.lit(False)).alias("from_batch"))


def newest_documents(docs: DataFrame) -> DataFrame:
    """One document per feed and day, the newest (ties: greatest doc_id); all without a day stay."""
    newest = F.max_by(F.struct(*docs.columns), F.struct("written_at", "doc_id"))
    dated = docs.where(F.col("date_for").isNotNull()).groupBy("feed_id", "date_for").agg(newest.alias("doc")).select("doc.*")
    return dated.unionByName(docs.where(F.col("date_for").isNull()))


def compact_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the document target with the newest document of each day; its fields afterwards."""
    t = Tables(spark, folder)
    store, _ = _working_store(spark, t, "compaction", warehouse=False)
    store.overwrite_documents(newest_documents(store.docs()))
    return store.docs().select("doc_id", "feed_id", "date_for", "written_at", F.explode_outer("fields").alias("code", "delta"))


def quarantine_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Set unusable snapshot files aside, ids and bodies; the list of them."""
    return set_aside_snapshots(spark, Tables(spark, folder), TargetStore(spark, scratch_path(spark, "quarantine")))


def quarantine_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Set unreadable report rows aside; the list of them."""
    store = TargetStore(spark, scratch_path(spark, "quarantine"))
    store.quarantine("reports", rep.quarantine_bad_reports(Tables(spark, folder).count_reports), "report_id")
    return spark.read.parquet(store.quarantine_path("reports"))


# ---------------------------------------------------------------- resuming

def resume_marks(feeds: DataFrame, load_runs: DataFrame) -> DataFrame:
    """feed_id, mark, latest_loaded for feeds whose last run did not succeed.

    mark = the start mark recorded by that run, else the feed's start date, else
    2020-01-01.
    """
    last = tg.last_runs(load_runs).where(F.col("status") != "succeeded")
    return last.join(feeds.select("feed_id", "start_date"), "feed_id").select(
        "feed_id",
        F.coalesce("start_mark", "start_date", F.lit(DEFAULT_START)).alias("mark"),
        F.lit(None).cast("date").alias("latest_loaded"),
    )


def resume_batches(t: Tables, load_runs: DataFrame) -> DataFrame:
    """Batches of interrupted feeds from their recorded marks: feed_id, day, series_code, delta."""
    marks = resume_marks(t.feeds, load_runs)
    return all_feed_batches(t, marks).drop("anchor_missing")


def resume_loads(spark: SparkSession, t: Tables, store: TargetStore, work: str) -> DataFrame:
    """Redo every interrupted feed's load into ``store`` from its recorded start mark.

    Afterwards every target day after the recorded mark equals the recomputed batch
    exactly, for either target kind (partial days of the stopped run are replaced
    or removed); a succeeded run row is logged per resumed feed.  Returns the batch.
    """
    runs = store.runs()
    marks = materialize(resume_marks(t.feeds, runs), f"{work}/marks")
    batch = materialize(resume_batches(t, runs), f"{work}/batch")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    kinds = t.feeds.select("feed_id", "target_kind")
    doc_ids = kinds.where(F.col("target_kind") == "documents").select("feed_id")
    wh_ids = kinds.where(F.col("target_kind") != "documents").select("feed_id")
    doc_marks = marks.join(doc_ids, "feed_id", "left_semi")
    wh_marks = marks.join(wh_ids, "feed_id", "left_semi")
    docs = documents_from_batch(batch.join(doc_ids, "feed_id", "left_semi"), now)
    named = sp.with_column_names(batch.join(wh_ids, "feed_id", "left_semi"), t.series_map).select(
        F.lit(-1).cast("bigint").alias("copy_batch"), "feed_id", F.col("day").alias("date_for"),
        "column_name", "delta",
    )
    with store.together():
        store.replace_after_marks("documents", docs, doc_marks)
        store.replace_after_marks("warehouse", named, wh_marks)
    last_run = store.runs().agg(F.max("run_id")).first()[0] or 0
    resumed = batch.groupBy("feed_id").agg(F.count(F.lit(1)).alias("cells_loaded"))
    store.append_runs(
        run_rows(t.feeds.join(marks, "feed_id", "left_semi"), marks.withColumn("latest_loaded", F.col("mark")),
                 now, last_run + 1, "succeeded", now, resumed)
    )
    return batch


def resume_unfinished_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Redo every interrupted feed's load from its recorded start mark, in a working copy of the targets."""
    t = Tables(spark, folder)
    work = scratch_path(spark, "resume")
    store = TargetStore(spark, f"{work}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    return resume_loads(spark, t, store, work)


# ---------------------------------------------------------------- exports

def export_deltas_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full differences as header CSV files in parallel and read them back."""
    path = scratch_path(spark, "deltas_csv")
    write_csv(rp.report_deltas(Tables(spark, folder)), path)
    return read_csv(spark, path, DELTA_CSV_DDL)


def publish_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse feeds' current batch at one fixed folder, twice; read back the folder."""
    t = Tables(spark, folder)
    wh_ids = t.feeds.where(F.col("target_kind") == "warehouse").select("feed_id")
    batch = rp.rows_batch(t).join(wh_ids, "feed_id", "left_semi").select("feed_id", "day", "series_code", "delta")
    batch = materialize(batch, scratch_path(spark, "batch"))
    target = f"{checkpoint_root(spark)}/dailydiff/published/latest"
    publish(batch, target)
    publish(batch, target)
    return read_csv(spark, target, DELTA_CSV_DDL)


# ---------------------------------------------------------------- replaying the schedule

RUN_HOUR = 8
FIRST_RUN = dt.date(2020, 3, 2)
LAST_RUN = dt.date(2022, 1, 1)


def first_run_day(ts, hour: int = RUN_HOUR):
    """Date of the first daily run (at ``hour``:00 UTC) that sees a row received at ``ts``.

    Computed on epoch microseconds, so it does not depend on the session time zone.
    """
    day_us = 86_400_000_000
    us = F.unix_micros(ts)
    day = F.floor(us / day_us).cast("int")
    late = (us - day.cast("bigint") * day_us) > hour * 3_600_000_000
    return F.date_from_unix_date(day + F.when(late, 1).otherwise(0))


def backfill(feeds: DataFrame, reports: DataFrame, first_run: dt.date = FIRST_RUN,
             last_run: dt.date = LAST_RUN, hour: int = RUN_HOUR) -> DataFrame:
    """Final target after daily append-mode runs of every report-row feed, starting empty.

    A run on day D sees the reports received by D at ``hour``:00 UTC.  Its mark is
    the greatest day loaded by earlier runs (else the start date); since every
    seen day at or after the mark gets loaded, that is also the greatest reading
    day seen by the previous run.  So each run's mark and last day come from a
    running maximum over a per-feed table of run days (bounded by the calendar),
    and only the reports on a run's own batch days are joined to it, by
    (feed, day).  No run depends on another run's output, and nothing loops on
    the driver.
    """
    v = rep.valid_reports(reports).join(feed_src.rows_feeds(feeds).select("feed_id"), "feed_id", "left_semi")
    v = v.withColumn("run_day", F.greatest(first_run_day(F.col("reported_at"), hour), F.lit(first_run))) \
        .where(F.col("run_day") <= F.lit(last_run))
    starts = feed_src.feed_start(feeds)
    arrivals = v.groupBy("feed_id", "run_day").agg(F.max("day").alias("max_day"))
    w = Window.partitionBy("feed_id").orderBy("run_day")
    runs = (
        arrivals.join(F.broadcast(starts), "feed_id")
        .withColumn("hi", F.greatest(F.max("max_day").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.col("start")))
        .withColumn("mark", F.coalesce(F.lag("hi").over(w), F.col("start")))
        .where(F.col("hi") > F.col("mark"))
        .select("feed_id", "run_day", "mark", "hi")
    )
    run_days = runs.select(
        "feed_id", "run_day", "mark", F.explode(F.sequence("mark", "hi")).alias("day")
    )
    seen = v.withColumnRenamed("run_day", "seen_on").join(run_days, ["feed_id", "day"]).where(
        F.col("seen_on") <= F.col("run_day")
    )
    latest = seen.groupBy("feed_id", "run_day", "mark", "series_code", "day").agg(
        F.max_by("total", F.struct("reported_at", "report_id")).alias("total")
    )
    deltas = cumulative_to_delta(
        latest, ["feed_id", "run_day", "mark"], days=seen.select("feed_id", "run_day", "mark", "day")
    )
    return deltas.where(F.col("day") > F.col("mark")).select("feed_id", "day", "series_code", "delta")


def backfill_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the daily schedule over the whole span for report-row feeds; the final target."""
    t = Tables(spark, folder)
    return backfill(t.feeds, t.count_reports)
