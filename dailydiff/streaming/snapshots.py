"""Structured Streaming over snapshot files: keep the targets current as files arrive.

Each micro-batch takes the files that arrived, judges and flattens them, and
loads every usable file of a json feed as its feed's run file, in arrival order
(arrived_at, then snapshot_id).  A file's mark is the target's mark as left by
the existing contents and all earlier files: the mark read from the target at
the start of the batch, raised by the last day of every earlier file of the
batch that loads any cell.  Each file therefore loads only days past
every earlier file, so files of one batch never write the same day, and the whole
batch is differenced and written in one set-based pass.

Files older than the mark, and byte-identical redeliveries, load nothing.
Unusable files are quarantined.  Every loaded cell is also recorded under the
batch id, and a replayed batch writes the cells of its own record again.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.operators.incremental import batch_deltas
from dailydiff.operators.sinks import documents_from_batch
from dailydiff.operators.store import TargetStore
from dailydiff.session import is_written, materialize
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import snapshots as snap
from dailydiff.sources import targets as tg


def file_marks(verdict: DataFrame, base_marks: DataFrame) -> DataFrame:
    """feed_id, snapshot_id, mark, latest_loaded for every usable file, in arrival order."""
    usable = verdict.where("usable")
    objects = snap.snapshot_days(usable).where(F.col("payload_kind") == "object")
    filled = snap.flatten_snapshot_payloads(verdict).where(F.col("series_code").isNotNull())
    files = (
        usable.select("feed_id", "snapshot_id", "arrived_at")
        .join(objects.groupBy("snapshot_id").agg(F.max("day").alias("last_day")), "snapshot_id", "left")
        .join(filled.groupBy("snapshot_id").agg(F.max("day").alias("last_filled")), "snapshot_id", "left")
    )
    marked = files.join(F.broadcast(base_marks.select("feed_id", "mark", "latest_loaded")), "feed_id")
    return marked.groupBy("feed_id").applyInArrow(
        _follow_marks, "feed_id bigint, snapshot_id bigint, mark date, latest_loaded date")


def _follow_marks(files: pa.Table) -> pa.Table:
    """The mark that each file of one feed meets, in arrival order.

    A file loads cells, and so moves the mark, only if it names a series on or after the mark
    and has a day after it.  One short row per file is held, and each is looked at once.
    """
    files = files.sort_by([("arrived_at", "ascending"), ("snapshot_id", "ascending")])
    mark, latest = files["mark"][0].as_py(), files["latest_loaded"][0].as_py()
    marks, loaded = [], []
    for last_day, last_filled in zip(files["last_day"].to_pylist(), files["last_filled"].to_pylist()):
        marks.append(mark)
        loaded.append(latest)
        if last_day and last_filled and last_filled >= mark and last_day > mark:
            mark = latest = last_day
    return pa.table({"feed_id": files["feed_id"], "snapshot_id": files["snapshot_id"],
                     "mark": pa.array(marks, pa.date32()), "latest_loaded": pa.array(loaded, pa.date32())})


def load_files(spark: SparkSession, files: DataFrame, feeds: DataFrame, series_map: DataFrame,
               store: TargetStore, record: str, now: dt.datetime) -> None:
    """Load one batch of snapshot files into ``store`` and record the loaded cells at ``record``.

    The record is written before the targets.  A replayed batch takes its cells from it, since
    the marks may have moved already, and writes the same days again.
    """
    jf = feed_src.json_feeds(feeds)
    # A first batch may hold years of files, which a cache would keep in the executors' memory.
    v = materialize(snap.with_verdict(snap.tokenize_snapshots(files.join(jf.select("feed_id"), "feed_id", "left_semi"), feeds)))
    store.quarantine("snapshots", snap.quarantine_bad_snapshots(v).withColumn("quarantined_at", F.lit(now)), "snapshot_id")
    if not is_written(spark, record):
        base = tg.marks_after(jf, store.latest_days())
        marks = file_marks(v, base)
        readings = snap.flatten_snapshot_payloads(v).select("feed_id", "snapshot_id", "day", "series_code", "total")
        loaded = batch_deltas(readings, marks, ["feed_id", "snapshot_id"]).drop("anchor_missing")
        loaded = loaded.join(v.select("snapshot_id", "arrived_at"), "snapshot_id")
        loaded.write.mode("overwrite").parquet(record)
    cells = spark.read.parquet(record)
    kinds = F.broadcast(jf.select("feed_id", "target_kind"))
    docs = cells.join(kinds, "feed_id").where(F.col("target_kind") == "documents")
    if not docs.isEmpty():
        store.upsert_documents(documents_from_batch(docs, now))
    wh = cells.join(kinds, "feed_id").where(F.col("target_kind") != "documents")
    if not wh.isEmpty():
        mapping = feed_src.column_mapping_resolution(series_map).select(
            "feed_id", F.col("code").alias("series_code"), F.col("column_name").alias("_mapped")
        )
        store.replace_warehouse_days(
            wh.join(mapping, ["feed_id", "series_code"], "left").select(
                F.col("snapshot_id").alias("copy_batch"),
                "feed_id",
                F.col("day").alias("date_for"),
                F.coalesce("_mapped", "series_code").alias("column_name"),
                "delta",
            )
        )
    v.unpersist()


def stream_snapshot_loads(spark: SparkSession, source_dir: str, file_glob: str, feeds: DataFrame,
                          series_map: DataFrame, store: TargetStore, work: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Consume snapshot files and load each into its feed's target; return every loaded cell.

    Output: feed_id, date_for (date), series_code, delta; when a later file loads
    a cell again, its value.  Calling again with the same ``work`` resumes after
    the last committed batch.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    cells_dir, checkpoint = f"{work}/cells", f"{work}/checkpoint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        load_files(spark, batch, feeds, series_map, store, f"{cells_dir}/batch_id={batch_id}", now)

    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    cells = spark.read.parquet(cells_dir)
    return cells.groupBy("feed_id", F.col("day").alias("date_for"), "series_code").agg(
        F.max_by("delta", F.struct("batch_id", "arrived_at", "snapshot_id")).alias("delta")
    )
