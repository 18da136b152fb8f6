"""Jobs over JSON snapshot feeds: decoding, validation, flattening and the incremental batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.functions.values import readable_date
from dailydiff.operators.incremental import batch_deltas
from dailydiff.plans.tables import Tables
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import reports as rep
from dailydiff.sources import snapshots as snap
from dailydiff.sources.targets import feed_high_water_marks


# ---------------------------------------------------------------- building blocks

def verdict(t: Tables) -> DataFrame:
    """Every snapshot tokenized and judged (see :func:`snap.with_verdict`), once per job."""
    return t.snapshot_verdict


def flat(t: Tables, v: DataFrame | None = None) -> DataFrame:
    """Long readings of every usable file."""
    return snap.flatten_snapshot_payloads(v if v is not None else verdict(t))


def run_file_readings(t: Tables, v: DataFrame | None = None) -> DataFrame:
    """Readings of each json feed's run file (its newest usable snapshot)."""
    v = v if v is not None else verdict(t)
    runs = snap.run_files(v)
    return flat(t, v).join(F.broadcast(runs), ["feed_id", "snapshot_id"], "left_semi")


def json_marks(t: Tables, kind: str | None = None, marks: DataFrame | None = None) -> DataFrame:
    """High-water marks of json feeds, optionally of one target kind; by default those of the tables."""
    f = feed_src.json_feeds(t.feeds)
    if kind is not None:
        f = f.where(F.col("target_kind") == kind)
    if marks is None:
        marks = feed_high_water_marks(t.feeds, t.doc_store, t.warehouse_rows)
    return marks.join(f.select("feed_id"), "feed_id", "left_semi")


def json_batch(t: Tables, kind: str | None = None, v: DataFrame | None = None, marks: DataFrame | None = None) -> DataFrame:
    """New days' differences of json feeds from their run file: feed_id, day, series_code, delta."""
    return batch_deltas(run_file_readings(t, v), json_marks(t, kind, marks)).drop("anchor_missing")


def with_column_names(batch: DataFrame, series_map: DataFrame) -> DataFrame:
    """Add each code's mapped warehouse column (the code itself when unmapped) and its position."""
    mapping = feed_src.column_mapping_resolution(series_map).select(
        "feed_id", F.col("code").alias("series_code"), F.col("column_name").alias("_mapped"),
        F.col("position").alias("column_position"),
    )
    return batch.join(mapping, ["feed_id", "series_code"], "left").withColumn(
        "column_name", F.coalesce("_mapped", "series_code")
    ).drop("_mapped")


# ---------------------------------------------------------------- queries

def decode_snapshot_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: does it parse in its declared encoding, and what does its root hold."""
    return snap.decode_snapshot_bodies(verdict(Tables(spark, folder)))


def quarantine_bad_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable snapshot files with the first rule they break."""
    return snap.quarantine_bad_snapshots(verdict(Tables(spark, folder)))


def flatten_snapshot_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Long readings (snapshot_id, feed_id, day, series_code, total) of every usable file."""
    return flat(Tables(spark, folder)).drop("arrived_at")


def explode_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day entry of every usable file, with the kind of its payload."""
    return snap.explode_snapshot_days(verdict(Tables(spark, folder)))


def duplicate_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once with identical bytes."""
    return snap.duplicate_snapshot_files(Tables(spark, folder).snapshots)


def snapshot_latest_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each json feed's newest file, its run file, and whether the run file is stale."""
    t = Tables(spark, folder)
    return snap.snapshot_latest_per_feed(t.feeds, verdict(t))


def snapshot_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Documents-target json feeds: new days' differences from the run file, date_for as text."""
    b = json_batch(Tables(spark, folder), "documents")
    return b.select("feed_id", F.date_format("day", "yyyy-MM-dd").alias("date_for"), "series_code", "delta")


def snapshot_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse-target json feeds: new days' differences under mapped column names."""
    t = Tables(spark, folder)
    b = with_column_names(json_batch(t, "warehouse"), t.series_map)
    return b.select("feed_id", F.col("day").alias("date_for"), "series_code", "column_name", "delta")


def snapshot_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Past days whose totals changed between consecutive distinct files of a feed."""
    t = Tables(spark, folder)
    v = verdict(t)
    rows = flat(t, v).where(F.col("series_code").isNotNull())
    files = v.select("snapshot_id", "feed_id", "arrived_at", "body_hash").join(
        rows.select("snapshot_id").distinct(), "snapshot_id", "left_semi"
    )
    # Keep the first delivery of each distinct body; later identical copies are skipped.
    first_copy = Window.partitionBy("feed_id", "body_hash").orderBy("arrived_at", "snapshot_id")
    seq = Window.partitionBy("feed_id").orderBy("arrived_at", "snapshot_id")
    chain = (
        files.withColumn("_copy", F.row_number().over(first_copy))
        .where(F.col("_copy") == 1)
        .select("snapshot_id", F.lag("snapshot_id").over(seq).alias("prev_snapshot_id"))
        .where(F.col("prev_snapshot_id").isNotNull())
    )
    cur = rows.join(chain, "snapshot_id").select(
        "feed_id", "snapshot_id", "prev_snapshot_id", "day", "series_code", F.col("total").alias("new_total")
    )
    old = rows.select(
        F.col("snapshot_id").alias("prev_snapshot_id"), "day", "series_code", F.col("total").alias("old_total")
    )
    return cur.join(old, ["prev_snapshot_id", "day", "series_code"]).where(
        ~F.col("old_total").eqNullSafe(F.col("new_total"))
    ).select("feed_id", "snapshot_id", "prev_snapshot_id", "day", "series_code", "old_total", "new_total")


def validate_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable date strings per source and feed: reports, stored documents, snapshot day keys."""
    t = Tables(spark, folder)

    def audit(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.groupBy("feed_id").agg(
            F.count(col).alias("checked"),
            F.count_if(F.col(col).isNotNull() & ~F.coalesce(readable_date(col), F.lit(False))).alias("invalid"),
            F.count_if(F.col(col).isNull()).alias("nulls"),
        ).select(F.lit(source).alias("source"), "feed_id", "checked", "invalid", "nulls")

    reports = audit(rep.distinct_reports(t.count_reports), "count_reports", "report_date")
    docs = audit(t.doc_store, "doc_store", "date_for")
    keys = audit(snap.date_key_occurrences(verdict(t)), "snapshots", "key")
    return reports.unionByName(docs).unionByName(keys)


def series_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day each code appears, from reports or snapshot files by feed format."""
    t = Tables(spark, folder)
    r = rep.valid_reports(t.count_reports).select("feed_id", "series_code", "day")
    s = flat(t).where(F.col("series_code").isNotNull()).select("feed_id", "series_code", "day")
    fmt = F.broadcast(t.feeds.select("feed_id", "format"))
    return (
        r.unionByName(s)
        .groupBy("feed_id", "series_code")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .join(fmt, "feed_id", "left")
        .select(
            "feed_id", "series_code", "first_day", "last_day",
            F.when(F.col("format") == "json", F.lit("snapshots")).otherwise(F.lit("reports")).alias("source"),
        )
    )
