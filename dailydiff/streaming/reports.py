"""Structured Streaming over report rows.

``stream_report_deltas`` keeps the differences of every series current while
reports arrive.  It stores one row per reading, with its total and difference; cells
without a reading are 0 and are filled in when the result is read.  Each micro-batch

1. has its unreadable rows quarantined under its own batch id;
2. finds the days its reports change: those they are for, and the next day of the
   feed after each, whose differences are taken from them;
3. reads the stored readings of these days and of the day before each, differences
   them again and puts them in place, all at once.

So a batch costs what the days around its reports cost, however long the stream has
run.  The final table does not depend on how the stream was cut into batches or where
it was stopped and restarted: a replayed batch finds its own reports and changes
nothing.  The checkpoint records which input files were committed.

``late_drop_counts`` is the lateness rule of a live per-day counter: a report is
dropped when its day is more than ``lateness`` days before the greatest day among
reports received strictly earlier.  That is the event-time watermark a stream
would apply if every report were its own micro-batch; it is computed here as a
distributed prefix maximum over row-balanced range buckets, never by ordering
all reports in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.functions.values import non_negative_delta
from dailydiff.operators.grid import fill_gaps
from dailydiff.operators.store import TargetStore
from dailydiff.session import materialize
from dailydiff.sources import feeds as feed_src
from dailydiff.sources import reports as rep


def take_in_batch(batch: DataFrame, feeds: DataFrame, store: TargetStore) -> None:
    """Bring the readings in ``store`` and their differences up to date with a batch of reports."""
    starts = feed_src.feed_start(feed_src.rows_feeds(feeds))
    new = materialize(rep.readings_since(rep.valid_reports(batch), starts))
    if new.isEmpty():
        return
    reported = new.select("feed_id", "day").distinct()
    known = store.reading_days().select("feed_id", F.col("date_for").alias("day"), F.lit(False).alias("is_new"))
    days = known.unionByName(reported.withColumn("is_new", F.lit(True))).groupBy("feed_id", "day").agg(F.max("is_new").alias("is_new"))
    in_order = Window.partitionBy("feed_id").orderBy("day")  # one row per day
    changed = materialize(days.select(
        "feed_id", "day", F.lag("day").over(in_order).alias("day_before"),
        (F.col("is_new") | F.lag("is_new", 1, False).over(in_order)).alias("changes"),
    ).where("changes").drop("changes"))
    needed = changed.select("feed_id", F.explode(F.array("day", "day_before")).alias("date_for")).where("date_for is not null").distinct()
    stored = store.readings(needed).withColumnRenamed("date_for", "day").drop("delta")
    current = rep.latest_revisions(new.unionByName(stored))
    # Every reading of the day before is here, so a series' last one is on that day or there is none.
    last = F.lag(F.struct("day", "total")).over(Window.partitionBy("feed_id", "series_code").orderBy("day"))
    met = current.withColumn("last", last).join(changed, ["feed_id", "day"])
    zero = F.lit(0).cast("bigint")
    before = F.when(F.col("last.day") == F.col("day_before"), F.coalesce("last.total", zero)).otherwise(zero)
    delta = F.when(F.col("day_before").isNull(), zero).otherwise(non_negative_delta(F.coalesce("total", zero), before))
    store.enter_readings(materialize(met.withColumn("delta", delta).withColumnRenamed("day", "date_for")))


def stream_report_deltas(spark: SparkSession, source_dir: str, file_glob: str, feeds: DataFrame,
                         work: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume report files from ``source_dir`` and return every difference: feed_id, day, series_code, delta.

    ``work`` holds the checkpoint, the quarantine and the readings with their differences;
    calling again with the same ``work`` resumes after the last committed batch.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    store = TargetStore(spark, f"{work}/store")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rep.quarantine_bad_reports(batch).write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")
        take_in_batch(batch, feeds, store)

    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return fill_gaps(store.readings().withColumnRenamed("date_for", "day"),
                     store.reading_days().withColumnRenamed("date_for", "day"), ["feed_id"])


def late_drop_counts(reports: DataFrame, lateness: int = 3) -> DataFrame:
    """Per feed and report day: kept and dropped reports under the lateness rule.

    Reports (distinct report_id, readable date) are taken in (reported_at,
    report_id) order.  They are range-partitioned on that order into buckets of
    about equal row counts (the key is unique, so a burst of reports at one
    instant is still split).  The greatest earlier day of a report is the larger
    of the running maximum inside its bucket and the maximum over all earlier
    buckets, a table of one row per bucket.
    """
    spark = reports.sparkSession
    buckets = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    r = rep.with_report_checks(rep.distinct_reports(reports)).where("date_ok").select(
        "report_id", "feed_id", F.col("report_date").try_cast("date").alias("d"), "reported_at",
    )
    # The bucket is the range partition a row landed in; it is stored once, because
    # the range bounds come from a sample and a second evaluation could differ.
    ranged = materialize(
        r.repartitionByRange(buckets, "reported_at", "report_id").withColumn("_b", F.spark_partition_id())
    )
    per_bucket = ranged.groupBy("_b").agg(F.max("d").alias("bucket_max"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("_b", F.max("bucket_max").over(before).alias("prior_max"))
    within = Window.partitionBy("_b").orderBy("reported_at", "report_id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = ranged.withColumn("in_max", F.max("d").over(within)).join(F.broadcast(prior), "_b")
    limit = F.greatest("in_max", "prior_max")
    dropped = F.coalesce(F.col("d") < F.date_sub(limit, lateness), F.lit(False))
    return ordered.groupBy("feed_id", F.col("d").alias("report_date")).agg(
        F.count_if(~dropped).alias("kept"), F.count_if(dropped).alias("dropped")
    ).where(F.col("kept") > 0)


WEEKLY_DDL = "feed_id bigint, report_date date, reports bigint, week int"


def count_received_weeks(spark: SparkSession, batch: DataFrame, batch_id: int, received: str, counts: str) -> None:
    """Bring the counts of every week of receipt that ``batch`` has reports from up to date.

    A redelivered report has the same receipt time, so only reports of these weeks are read again
    to count each once.  A replayed batch rewrites its own rows.
    """
    monday = F.floor((F.floor(F.unix_micros("reported_at") / 86_400_000_000) + 3) / 7).cast("int")
    rows = rep.with_report_checks(batch).where(F.col("date_ok") & F.col("reported_at").isNotNull()).select(
        "report_id", "feed_id", F.col("report_date").try_cast("date").alias("report_date"), monday.alias("week"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("week").parquet(f"{received}/batch_id={batch_id}")
    schema = "report_id bigint, feed_id bigint, report_date date, batch_id bigint, week int"
    known = spark.read.schema(schema).parquet(received)
    weeks = known.where(F.col("batch_id") == batch_id).select("week").distinct()
    (
        known.join(F.broadcast(weeks), "week", "left_semi").dropDuplicates(["report_id"])
        .groupBy("feed_id", "report_date", "week").agg(F.count(F.lit(1)).alias("reports"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(counts)
    )


def counts_in_time(weekly: DataFrame, lateness: int = 3) -> DataFrame:
    """Reports per feed and reported day without those that came too late.

    ``weekly`` has feed_id, report_date, week (of receipt) and reports.  A report is late when its
    day is more than ``lateness`` days before the greatest day reported in earlier weeks; its
    own week never makes it late.
    """
    before = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)  # one row per week
    earlier = weekly.groupBy("week").agg(F.max("report_date").alias("latest")).select(
        "week", F.max("latest").over(before).alias("earlier"))
    in_time = F.col("earlier").isNull() | (F.col("report_date") >= F.date_sub("earlier", lateness))
    return weekly.join(F.broadcast(earlier), "week").where(in_time).groupBy("feed_id", "report_date").agg(
        F.sum("reports").alias("reports"))


def stream_report_counts(spark: SparkSession, source_dir: str, file_glob: str, work: str,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Count reports per feed and reported day as files arrive (see :func:`counts_in_time`).

    Reports are taken week by week of receipt, however the files cut them.  Calling again with
    the same ``work`` resumes after the last committed batch.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    counts = f"{work}/counts"
    spark.createDataFrame([], WEEKLY_DDL).write.mode("append").partitionBy("week").parquet(counts)
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    stream.writeStream.foreachBatch(
        lambda batch, batch_id: count_received_weeks(spark, batch, batch_id, f"{work}/received", counts)
    ).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return counts_in_time(spark.read.schema(WEEKLY_DDL).parquet(counts))
