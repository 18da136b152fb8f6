"""Repairs of the load targets, and two views of reports that loads do not give.

The repairs change a working copy of the targets as a whole or not at all, and a second run finds
nothing more to change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.operators.sinks import documents_from_batch
from dailydiff.operators.store import TargetStore
from dailydiff.plans.jobs import materialize, set_aside_snapshots
from dailydiff.plans.snapshots import flat, with_column_names
from dailydiff.plans.tables import Tables
from dailydiff.plans.targets import full_history_rebuild
from dailydiff.session import scratch_path
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import reports as rep
from dailydiff.sources import targets as tg


def own_entries(feeds: DataFrame, store: TargetStore) -> DataFrame:
    """feed_id, day of every document or warehouse row in its feed's own target; day may be null."""
    in_documents = F.col("target_kind") == "documents"
    docs = tg.doc_dates(store.docs()).select("feed_id", "day").join(F.broadcast(feeds.where(in_documents).select("feed_id")), "feed_id", "left_semi")
    rows = store.warehouse().select("feed_id", F.col("date_for").alias("day")).join(
        F.broadcast(feeds.where(~in_documents).select("feed_id")), "feed_id", "left_semi")
    return docs.unionByName(rows)


# ---------------------------------------------------------------- taking loads back

def undo_loads(feeds: DataFrame, store: TargetStore, load_runs: DataFrame, work: str) -> DataFrame:
    """Remove what each feed's latest succeeded run, and any unfinished one after it, has put into its target.

    Everything dated after the day that the run started from goes.  Returns one row per feed with
    such a run: what went, and the ``next_mark`` from which the next load starts.
    """
    last = load_runs.where("status = 'succeeded'").groupBy("feed_id").agg(
        F.max_by(F.struct("run_id", "start_mark"), F.struct("started_at", "run_id")).alias("run"))
    runs = materialize(last.join(feeds.select("feed_id", "target_kind"), "feed_id").select(
        "feed_id", "target_kind", "run.run_id", F.col("run.start_mark").alias("mark")), f"{work}/runs")
    gone = own_entries(feeds, store).join(F.broadcast(runs), "feed_id").where(  # one row per feed
        F.col("day").isNotNull() & (F.col("mark").isNull() | (F.col("day") > F.col("mark"))))
    figures = materialize(gone.groupBy("feed_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("day").alias("days_removed"),
        F.count("*").alias("entries_removed")), f"{work}/removed")
    changed = runs.join(figures, "feed_id", "left_semi")
    with store.together():
        store.replace_after_marks("documents", None, changed.where("target_kind = 'documents'"))
        store.replace_after_marks("warehouse", None, changed.where("target_kind != 'documents'"))
    marks = tg.marks_after(feeds, store.latest_days()).select("feed_id", F.col("mark").alias("next_mark"))
    return runs.join(figures, "feed_id", "left").join(marks, "feed_id").na.fill(0, ["days_removed", "entries_removed"]).select(
        "feed_id", "run_id", "first_day", "last_day", "days_removed", "entries_removed", "next_mark")


def undo_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Take every feed's latest load back out of a working copy of the targets, as after a bad delivery."""
    t, work = Tables(spark, folder), scratch_path(spark, "undo")
    return undo_loads(t.feeds, TargetStore(spark, f"{work}/store").seed(t.doc_store, t.warehouse_rows), t.load_runs, work)


# ---------------------------------------------------------------- missing days

def fill_missing_days(t: Tables, store: TargetStore, work: str) -> DataFrame:
    """Load the days up to each feed's latest loaded one that its target lacks; the loaded cells.

    A load that stops while it writes leaves such holes, and later loads start after them.
    Days that are stored stay as they are.
    """
    latest = tg.marks_after(t.feeds, store.latest_days()).where("latest_loaded is not null").select("feed_id", "latest_loaded")
    stored = own_entries(t.feeds, store).where("day is not null").distinct()
    cells = materialize(
        full_history_rebuild(t.spark, t.folder).join(F.broadcast(latest), "feed_id").where("day <= latest_loaded").drop("latest_loaded")
        .join(stored, ["feed_id", "day"], "left_anti"), f"{work}/cells")
    in_documents = t.feeds.where("target_kind = 'documents'").select("feed_id")
    rows = with_column_names(cells.join(in_documents, "feed_id", "left_anti"), t.series_map).withColumn(
        "copy_batch", F.lit(store.last_copy_batch() + 1).cast("long")).withColumnRenamed("day", "date_for")
    if not cells.isEmpty():
        with store.together():
            store.append_documents(documents_from_batch(
                cells.join(in_documents, "feed_id", "left_semi"), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            store.append_warehouse(rows)
    return cells


def missing_days_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load missing days into a working copy of the targets; unusable input is set aside."""
    t, work = Tables(spark, folder), scratch_path(spark, "missing_days")
    store = TargetStore(spark, f"{work}/store").seed(t.doc_store, t.warehouse_rows)
    set_aside_snapshots(spark, t, store)
    store.quarantine("reports", rep.quarantine_bad_reports(t.count_reports), "report_id")
    return fill_missing_days(t, store, work).select("feed_id", "day", "series_code", "delta")


# ---------------------------------------------------------------- warehouse rows

def current_columns(series_map: DataFrame) -> DataFrame:
    """feed_id, name, current: the column that each name of a feed stands for now.

    A name is a current column, else a code, else a former column that only one code had.
    """
    now = feed_src.column_mapping_resolution(series_map).select("feed_id", "code", F.col("column_name").alias("current"))
    newest = F.row_number().over(Window.partitionBy("feed_id", "code").orderBy(F.desc("added_on"), F.desc("series_id")))
    former = series_map.withColumn("turn", newest).where("turn > 1 and column_name is not null").groupBy(
        "feed_id", F.trim("column_name").alias("name")).agg(F.min("code").alias("code"), F.max("code").alias("other")).where("code = other")
    names = (
        now.select("feed_id", F.col("current").alias("name"), "current", F.lit(1).alias("turn"))
        .unionByName(now.select("feed_id", F.col("code").alias("name"), "current", F.lit(2).alias("turn")))
        .unionByName(former.join(now, ["feed_id", "code"]).select("feed_id", "name", "current", F.lit(3).alias("turn"))))
    return names.groupBy("feed_id", "name").agg(F.min_by("current", "turn").alias("current"))


def repaired_rows(series_map: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """Distinct rows of each copied batch, how often each was ``found`` and how many are ``kept``.

    A lost date is restored where the batch has one other date, and figures move to current
    columns.  A batch was copied as often as most of its rows are there.
    """
    batch = ["feed_id", "copy_batch"]
    dates = warehouse_rows.groupBy(*batch).agg(F.min("date_for").alias("first"), F.max("date_for").alias("last"))
    only = F.when(F.col("first") == F.col("last"), F.col("first"))
    found = (
        warehouse_rows.withColumn("name", F.trim("column_name"))
        .join(dates, batch).join(current_columns(series_map), ["feed_id", "name"], "left")
        .groupBy(*batch, F.coalesce("date_for", only).alias("date_for"), F.coalesce("current", "name").alias("column_name"), "delta")
        .agg(F.count("*").alias("found")))
    often = found.groupBy(*batch, F.col("found").alias("copies")).count()
    copies = often.groupBy(*batch).agg(F.max_by("copies", F.struct("count", -F.col("copies"))).alias("copies"))
    return found.join(copies, batch).withColumn("kept", F.ceil(F.col("found") / F.col("copies"))).drop("copies")


def warehouse_target_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a working copy of the warehouse without excess copies, lost dates and outdated columns."""
    t, work = Tables(spark, folder), scratch_path(spark, "warehouse_repair")
    store = TargetStore(spark, f"{work}/store").seed(warehouse_rows=t.warehouse_rows)
    repaired = materialize(repaired_rows(t.series_map, store.warehouse()), f"{work}/rows")
    store.overwrite_warehouse(repaired.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "kept"))))
    return repaired


# ---------------------------------------------------------------- reports over time

def reading_versions(statements: DataFrame) -> DataFrame:
    """Each total of a cell with the time it held.

    ``statements`` has feed_id, day, series_code, total, at and source_id.  Repeated totals of a cell
    are one version, a null counts as a total, and ``valid_to`` is null for the current one.
    """
    cell = ["feed_id", "day", "series_code"]
    in_order = Window.partitionBy(*cell).orderBy("at", "source_id")
    before = F.lag(F.struct("total")).over(in_order)
    changes = before.isNull() | ~before["total"].eqNullSafe(F.col("total"))
    numbered = statements.withColumn("changes", changes.cast("int")).withColumn("version", F.sum("changes").over(in_order))
    first = F.min(F.struct("at", "source_id", "total"))
    versions = numbered.groupBy(*cell, "version").agg(first.alias("first"), F.count("*").alias("statements"))
    return versions.select(
        *cell, "first.source_id", "first.total", F.col("first.at").alias("valid_from"),
        F.lead("first.at").over(Window.partitionBy(*cell).orderBy("version")).alias("valid_to"), "statements")


def reading_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every total that feeds have published, so past publications can be given again."""
    t = Tables(spark, folder)
    files = flat(t).where("series_code is not null").join(F.broadcast(feed_src.json_feeds(t.feeds).select("feed_id")), "feed_id", "left_semi")
    rows = rep.valid_reports(rep.distinct_reports(t.count_reports)).join(
        F.broadcast(feed_src.rows_feeds(t.feeds).select("feed_id")), "feed_id", "left_semi")
    cell = ["feed_id", "day", "series_code", "total"]
    statements = files.select(*cell, F.col("arrived_at").alias("at"), F.col("snapshot_id").alias("source_id")).unionByName(
        rows.select(*cell, F.col("reported_at").alias("at"), F.col("report_id").alias("source_id")))
    return materialize(reading_versions(statements), scratch_path(spark, "reading_versions"))


def spread_over_gaps(readings: DataFrame) -> DataFrame:
    """New cases of each calendar day, growth over missing readings shared evenly among the days it took.

    Loads put the whole running total on the first day after a missing reading; this is for
    analysis.  ``readings`` has feed_id, series_code, day and total without nulls.
    """
    in_order = Window.partitionBy("feed_id", "series_code").orderBy("day")
    steps = readings.select("feed_id", "series_code", "day", "total", F.lag("day").over(in_order).alias("from"),
                            F.lag("total").over(in_order).alias("before")).where(F.col("from").isNotNull())
    days = F.datediff("day", "from")
    return steps.select(
        "feed_id", "series_code", F.explode(F.sequence(F.date_add("from", 1), F.col("day"))).alias("day"),
        (F.greatest(F.col("total") - F.col("before"), F.lit(0)) / days).cast("double").alias("new_cases"), (days > 1).alias("estimated"))


def gap_corrected_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases of every report-row series without jumps after missing readings."""
    t = Tables(spark, folder)
    readings = rep.readings_since(rep.clean_count_reports(t.count_reports), feed_src.feed_start(feed_src.rows_feeds(t.feeds)))
    return spread_over_gaps(readings.where("total is not null"))
