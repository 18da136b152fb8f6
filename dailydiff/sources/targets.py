"""The two load targets as tables, and the high-water mark read from them.

* the document target (``doc_store``): one document per feed and day, keyed by
  the *string* ``date_for``, with a map of code to loaded difference;
* the warehouse target (``warehouse_rows``): long rows (feed, date, column, delta)
  appended by bulk copies (``copy_batch``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailydiff.functions.values import DEFAULT_START, parse_date_strict, readable_date


def doc_dates(doc_store: DataFrame) -> DataFrame:
    """doc_store with ``day`` parsed from ``date_for``; a non-null unreadable date fails the job."""
    return doc_store.withColumn(
        "day",
        F.when(F.col("date_for").isNull(), F.lit(None).cast("date"))
        .when(readable_date("date_for"), parse_date_strict("date_for"))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable date_for: "), F.col("date_for"))).cast("date")),
    )


def latest_loaded_days(feeds: DataFrame, doc_store: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """feed_id, target_kind, latest_loaded: greatest non-null date in the feed's own target."""
    docs = doc_dates(doc_store).where(F.col("day").isNotNull()).groupBy("feed_id").agg(
        F.max("day").alias("latest_loaded")
    ).withColumn("target_kind", F.lit("documents"))
    wh = warehouse_rows.where(F.col("date_for").isNotNull()).groupBy("feed_id").agg(
        F.max("date_for").alias("latest_loaded")
    ).withColumn("target_kind", F.lit("warehouse"))
    return docs.unionByName(wh)


def feed_high_water_marks(feeds: DataFrame, doc_store: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """:func:`marks_after` of what the given targets hold.

    The per-feed maximum is a partial aggregate, so the targets are scanned once and
    only one row per feed and partition crosses the network.
    """
    return marks_after(feeds, latest_loaded_days(feeds, doc_store, warehouse_rows))


def marks_after(feeds: DataFrame, latest: DataFrame) -> DataFrame:
    """Each feed's latest loaded day in its own target and the mark a load starts from.

    ``latest`` has feed_id, target_kind and latest_loaded.  mark = latest_loaded, else the feed's
    start_date, else 2020-01-01.
    """
    kinds = feeds.select(
        "feed_id",
        "start_date",
        F.when(F.col("target_kind") == "documents", F.lit("documents")).otherwise(F.lit("warehouse")).alias("target_kind"),
        F.col("target_kind").alias("declared_kind"),
    )
    return kinds.join(latest, ["feed_id", "target_kind"], "left").select(
        "feed_id",
        F.col("declared_kind").alias("target_kind"),
        "latest_loaded",
        F.coalesce("latest_loaded", "start_date", F.lit(DEFAULT_START)).alias("mark"),
    )


def doc_store_flatten(doc_store: DataFrame) -> DataFrame:
    """One row per document and field: doc_id, feed_id, date_for (as stored), code, delta."""
    return doc_store.select(
        "doc_id", "feed_id", "date_for", F.explode("fields").alias("code", "delta")
    )


def doc_store_latest_date(doc_store: DataFrame) -> DataFrame:
    """Each feed's newest document by date (ties: greatest written_at, then doc_id)."""
    d = doc_dates(doc_store).where(F.col("day").isNotNull())
    pick = F.max_by(F.struct("date_for", "doc_id", "written_at"), F.struct("day", "written_at", "doc_id"))
    return d.groupBy("feed_id").agg(pick.alias("w")).select(
        "feed_id", "w.date_for", "w.doc_id", "w.written_at"
    )


def warehouse_latest_date(warehouse_rows: DataFrame) -> DataFrame:
    """Each feed's newest warehouse day: latest, rows on it (duplicates counted), batches."""
    w = warehouse_rows.where(F.col("date_for").isNotNull())
    latest = w.groupBy("feed_id").agg(F.max("date_for").alias("latest"))
    return (
        w.join(latest, (w.feed_id == latest.feed_id) & (w.date_for == latest.latest), "left_semi")
        .groupBy("feed_id", F.col("date_for").alias("latest"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("copy_batch").alias("batches"))
    )


def doc_store_duplicates(doc_store: DataFrame) -> DataFrame:
    """Days holding more than one document, whether their fields agree, and which to keep."""
    d = doc_store.where(F.col("date_for").isNotNull()).select(
        "feed_id", "date_for", "doc_id", "written_at",
        # A canonical, order-free text form of the fields map (nulls compare equal).
        F.to_json(F.array_sort(F.map_entries("fields"))).alias("canon"),
    )
    return (
        d.groupBy("feed_id", "date_for")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.min("canon").alias("lo"),
            F.max("canon").alias("hi"),
            F.max_by("doc_id", F.struct("written_at", "doc_id")).alias("keep_doc_id"),
        )
        .where(F.col("docs") >= 2)
        .select("feed_id", "date_for", "docs", (F.col("lo") == F.col("hi")).alias("same_fields"), "keep_doc_id")
    )


def warehouse_duplicate_batches(warehouse_rows: DataFrame) -> DataFrame:
    """Days appended more than once: rows, distinct (column, delta) rows, excess, batches."""
    w = warehouse_rows.where(F.col("date_for").isNotNull())
    triples = w.groupBy("feed_id", "date_for", "column_name", "delta", "copy_batch").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_pair = triples.groupBy("feed_id", "date_for", "column_name", "delta").agg(
        F.sum("n").alias("n"), F.max("n").alias("max_triple")
    )
    per_day = per_pair.groupBy("feed_id", "date_for").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("max_triple").alias("max_triple"),
    )
    batches = w.groupBy("feed_id", "date_for").agg(F.count_distinct("copy_batch").alias("batches"))
    return (
        per_day.join(batches, ["feed_id", "date_for"])
        .where((F.col("max_triple") > 1) | (F.col("batches") > 1))
        .select(
            "feed_id", "date_for", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("excess_rows"), "batches",
        )
    )


def stored_day_totals(feeds: DataFrame, doc_store: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """feed_id, day, stored: what each target holds per day.

    Documents: the day's document with the greatest written_at (ties: doc_id), its
    field values summed with nulls as 0.  Warehouse: delta summed over distinct rows.
    """
    docs = doc_dates(doc_store).where(F.col("day").isNotNull())
    doc_sum = F.aggregate(
        F.map_values("fields"), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint"))
    )
    doc_days = docs.groupBy("feed_id", "day").agg(
        F.max_by(doc_sum, F.struct("written_at", "doc_id")).alias("stored")
    )
    doc_feeds = feeds.where(F.col("target_kind") == "documents").select("feed_id")
    doc_days = doc_days.join(doc_feeds, "feed_id", "left_semi")
    wh = warehouse_rows.where(F.col("date_for").isNotNull()).select(
        "feed_id", F.col("date_for").alias("day"), "column_name", "delta", "copy_batch"
    ).distinct()
    wh_days = wh.groupBy("feed_id", "day").agg(F.sum("delta").alias("stored"))
    wh_feeds = feeds.where(F.col("target_kind") != "documents").select("feed_id")
    wh_days = wh_days.join(wh_feeds, "feed_id", "left_semi")
    return doc_days.unionByName(wh_days)


def run_retry_summary(load_runs: DataFrame) -> DataFrame:
    """Each feed's load history: attempts, failures, retried marks and its last run."""
    marks = (
        load_runs.where(F.col("start_mark").isNotNull())
        .groupBy("feed_id", "start_mark").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("feed_id").agg(F.count_if(F.col("n") > 1).alias("retried_marks"))
    )
    last = F.max_by(
        F.struct("status", "start_mark", "started_at", "finished_at"), F.struct("started_at", "run_id")
    )
    per_feed = load_runs.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        last.alias("last"),
        F.sum(F.when(F.col("status") == "succeeded", F.col("rows_loaded"))).alias("loaded_rows"),
    )
    return per_feed.join(marks, "feed_id", "left").select(
        "feed_id",
        "attempts",
        "failed",
        F.coalesce("retried_marks", F.lit(0).cast("bigint")).alias("retried_marks"),
        F.col("last.status").alias("last_status"),
        F.col("last.start_mark").alias("last_start_mark"),
        F.col("last.started_at").alias("last_started_at"),
        F.col("last.finished_at").isNull().alias("unfinished"),
        "loaded_rows",
    )


def last_runs(load_runs: DataFrame) -> DataFrame:
    """feed_id, status, start_mark of each feed's latest run (ties: greatest run_id)."""
    last = F.max_by(F.struct("status", "start_mark", "run_id"), F.struct("started_at", "run_id"))
    return load_runs.groupBy("feed_id").agg(last.alias("l")).select(
        "feed_id", F.col("l.status").alias("status"), F.col("l.start_mark").alias("start_mark")
    )
