"""Queries over the load targets, the mapping and the run log; batch previews per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.operators.incremental import batch_deltas, new_day_counts
from dailydiff.plans import reports as rp
from dailydiff.plans import snapshots as sp
from dailydiff.plans.tables import Tables
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import reports as rep
from dailydiff.sources import snapshots as snap
from dailydiff.sources import targets as tg


def feed_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's latest loaded day in its own target and the mark a load starts from."""
    t = Tables(spark, folder)
    return tg.feed_high_water_marks(t.feeds, t.doc_store, t.warehouse_rows)


def doc_store_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's newest document in the document target."""
    return tg.doc_store_latest_date(Tables(spark, folder).doc_store)


def warehouse_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's newest warehouse day, its row count and bulk copies."""
    return tg.warehouse_latest_date(Tables(spark, folder).warehouse_rows)


def doc_store_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The document target as long rows, one per document field."""
    return tg.doc_store_flatten(Tables(spark, folder).doc_store)


def doc_store_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Days holding more than one document."""
    return tg.doc_store_duplicates(Tables(spark, folder).doc_store)


def warehouse_duplicate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Days appended to the warehouse more than once."""
    return tg.warehouse_duplicate_batches(Tables(spark, folder).warehouse_rows)


def column_mapping_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's code resolved to its target column name and position."""
    return feed_src.column_mapping_resolution(Tables(spark, folder).series_map)


def warehouse_raw_code_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse columns that hold a raw code although the mapping names another column."""
    t = Tables(spark, folder)
    return feed_src.warehouse_raw_code_columns(t.series_map, t.warehouse_rows)


def case_conflicting_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of a feed that differ only in letter case."""
    return feed_src.case_conflicting_codes(Tables(spark, folder).series_map)


def run_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's load history and the state of its last run."""
    return tg.run_retry_summary(Tables(spark, folder).load_runs)


# ---------------------------------------------------------------- batch previews

def candidate_days(t: Tables, v: DataFrame | None = None) -> DataFrame:
    """feed_id, day: the days a load of each feed would consider.

    Report-row feeds: every reading day (taken from the readable rows, which have
    the same days as the clean readings without the latest-revision pick).  JSON
    feeds: the object-payload days of the feed's run file.
    """
    rows_days = rep.reading_days(t.count_reports).join(
        feed_src.rows_feeds(t.feeds).select("feed_id"), "feed_id", "left_semi"
    )
    v = v if v is not None else sp.verdict(t)
    runs = snap.run_files(v)
    json_days = (
        snap.snapshot_days(v).where(F.col("payload_kind") == "object")
        .join(F.broadcast(runs), ["feed_id", "snapshot_id"], "left_semi")
        .select("feed_id", "day")
    )
    return rows_days.unionByName(json_days)


def feeds_with_new_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: its mark, the distinct days after it, and whether a load has anything to write."""
    t = Tables(spark, folder)
    marks = tg.feed_high_water_marks(t.feeds, t.doc_store, t.warehouse_rows)
    counts = new_day_counts(candidate_days(t), marks)
    return counts.select("feed_id", "mark", "new_days", (F.col("new_days") > 0).alias("has_new"))


def anchor_missing_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds with a non-empty target whose next batch has new days but no reading on the mark day."""
    t = Tables(spark, folder)
    marks = tg.feed_high_water_marks(t.feeds, t.doc_store, t.warehouse_rows)
    counts = new_day_counts(candidate_days(t), marks).join(
        marks.select("feed_id", "latest_loaded"), "feed_id"
    )
    return counts.where(
        F.col("latest_loaded").isNotNull() & (F.col("new_days") > 0) & ~F.col("has_anchor")
    ).select("feed_id", "mark", "first_new_day", "new_days")


def documents_json(batch: DataFrame) -> DataFrame:
    """One flat JSON document per feed and day: ``{"dateFor": "yyyy-MM-dd", code: delta, ...}``.

    The fields of one document are gathered per (feed, day); their number is the
    feed's series count, the size of the document itself.
    """
    per_day = batch.groupBy("feed_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("series_code", "delta"))).alias("fields")
    )
    date_text = F.date_format("day", "yyyy-MM-dd")
    # to_json escapes the codes; its leading brace is replaced by the dateFor field.
    body = F.when(
        F.size("fields") == 0, F.concat(F.lit('{"dateFor":"'), date_text, F.lit('"}'))
    ).otherwise(F.concat(F.lit('{"dateFor":"'), date_text, F.lit('",'), F.expr("substring(to_json(fields), 2)")))
    return per_day.select("feed_id", date_text.alias("date_for"), body.alias("document"))


def deltas_as_documents(spark: SparkSession, folder: str) -> DataFrame:
    """New daily differences of documents-target report feeds as one JSON document per day."""
    t = Tables(spark, folder)
    doc_feeds = t.feeds.where(F.col("target_kind") == "documents").select("feed_id")
    batch = rp.rows_batch(t).join(doc_feeds, "feed_id", "left_semi")
    return documents_json(batch)


def merged_documents(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The document target after an upsert of ``batch`` (feed_id, date_for, series_code, delta).

    Every existing document whose (feed, date_for) is in the batch is replaced by the
    batch document alone; all other documents (those without date_for and
    duplicated days included) are kept as they are.  One row per document:
    feed_id, date_for, fields, from_batch.
    """
    new = batch.groupBy("feed_id", "date_for").agg(
        F.map_from_entries(F.collect_list(F.struct("series_code", "delta"))).alias("fields")
    )
    kept = existing.join(new.select("feed_id", "date_for"), ["feed_id", "date_for"], "left_anti")
    return kept.select("feed_id", "date_for", "fields", F.lit(False).alias("from_batch")).unionByName(
        new.withColumn("from_batch", F.lit(True))
    )


def merge_documents(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`merged_documents` as one row per document field: feed_id, date_for, code, delta, from_batch."""
    return merged_documents(existing, batch).select(
        "feed_id", "date_for", F.explode("fields").alias("code", "delta"), "from_batch"
    )


def upsert_documents_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The document target after merging the documents-feed snapshot batch into it."""
    t = Tables(spark, folder)
    batch = sp.snapshot_incremental_upsert(spark, folder)
    return merge_documents(t.doc_store, batch)


def full_history_readings(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Readings for a rebuild from scratch, and their (feed_id, day) pairs.

    Report-row feeds: clean readings.  JSON feeds: for each day, the payload of the
    newest usable file (greatest arrived_at, then snapshot_id) that has the day as
    an object payload.  The day pairs of report feeds come from the raw rows, so
    the latest-revision pick runs once.
    """
    rows_ids = feed_src.rows_feeds(t.feeds).select("feed_id")
    rows = rp.clean_readings(t).join(rows_ids, "feed_id", "left_semi")
    rows_days = rep.reading_days(t.count_reports).join(rows_ids, "feed_id", "left_semi")
    v = sp.verdict(t)
    obj_days = snap.snapshot_days(v).where(F.col("payload_kind") == "object")
    chosen = obj_days.groupBy("feed_id", "day").agg(
        F.max_by("snapshot_id", F.struct("arrived_at", "snapshot_id")).alias("snapshot_id")
    )
    json_ids = feed_src.json_feeds(t.feeds).select("feed_id")
    json_rows = sp.flat(t, v).join(chosen, ["feed_id", "day", "snapshot_id"], "left_semi").join(
        json_ids, "feed_id", "left_semi"
    )
    cols = ["feed_id", "day", "series_code", "total"]
    readings = rows.select(*cols).unionByName(json_rows.select(*cols))
    days = rows_days.unionByName(chosen.join(json_ids, "feed_id", "left_semi").select("feed_id", "day"))
    return readings, days


def rebuild_marks(feeds: DataFrame) -> DataFrame:
    """Every feed starts from its start day with an empty target."""
    return feed_src.feed_start(feeds).select(
        "feed_id", F.col("start").alias("mark"), F.lit(None).cast("date").alias("latest_loaded")
    )


def full_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed's rows rebuilt from scratch since its start day, differenced once."""
    t = Tables(spark, folder)
    readings, days = full_history_readings(t)
    return batch_deltas(readings, rebuild_marks(t.feeds), days=days).drop("anchor_missing")


def target_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report-row feed days where the target disagrees with totals recomputed from current reports."""
    t = Tables(spark, folder)
    rows_ids = feed_src.rows_feeds(t.feeds).select("feed_id")
    rebuilt = batch_deltas(
        rp.clean_readings(t).join(rows_ids, "feed_id", "left_semi"),
        rebuild_marks(t.feeds),
        days=rep.reading_days(t.count_reports).join(rows_ids, "feed_id", "left_semi"),
    )
    marks = tg.feed_high_water_marks(t.feeds, t.doc_store, t.warehouse_rows).select("feed_id", "latest_loaded")
    expected = (
        rebuilt.join(F.broadcast(marks), "feed_id")
        .where(F.col("day") <= F.col("latest_loaded"))
        .groupBy("feed_id", "day").agg(F.sum("delta").alias("expected"))
    )
    stored = tg.stored_day_totals(t.feeds, t.doc_store, t.warehouse_rows).join(rows_ids, "feed_id", "left_semi")
    return (
        expected.join(stored, ["feed_id", "day"], "full_outer")
        .where(~F.col("expected").eqNullSafe(F.col("stored")))
        .select("feed_id", "day", "expected", "stored")
    )
