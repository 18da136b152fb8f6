"""Streaming jobs over the input folder: report rows and snapshot files read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailydiff.operators.store import TargetStore
from dailydiff.plans.tables import Tables
from dailydiff.session import scratch_path
from dailydiff.streaming.reports import late_drop_counts, stream_report_counts, stream_report_deltas
from dailydiff.streaming.snapshots import stream_snapshot_loads


# One batch takes all files that are there, since a table's files are in no order of arrival.
ALL_FILES = 1_000_000


def table_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream one table, stored as one file or as a folder of files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return folder, f"{name}.parquet"
    return path, "*.parquet"


def stream_reports_to_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the full differences while ``count_reports`` is consumed as a stream."""
    t = Tables(spark, folder)
    work = scratch_path(spark, "report_stream")
    return stream_report_deltas(spark, *table_source(spark, folder, "count_reports"), t.feeds, work, ALL_FILES)


def stream_report_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Reports kept and dropped per feed and day under a three-day lateness limit."""
    return late_drop_counts(Tables(spark, folder).count_reports, 3)


def stream_report_counts_live(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports per feed and day as they stream in, week by week, without those over three days behind."""
    return stream_report_counts(
        spark, *table_source(spark, folder, "count_reports"), scratch_path(spark, "report_counts"), ALL_FILES)


def snapshot_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load snapshot files as they arrive into a working copy of the targets; every loaded cell."""
    t = Tables(spark, folder)
    work = scratch_path(spark, "snapshot_stream")
    store = TargetStore(spark, f"{work}/store").seed(t.doc_store, t.warehouse_rows, t.load_runs)
    return stream_snapshot_loads(
        spark, *table_source(spark, folder, "snapshots"), t.feeds, t.series_map, store, work, ALL_FILES)
