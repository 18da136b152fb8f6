"""Writers: CSV export, fixed-location publication, and the rows of the two load targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOC_SCHEMA = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("feed_id", LongType()),
        StructField("date_for", StringType()),
        StructField("fields", MapType(StringType(), LongType())),
        StructField("written_at", TimestampType()),
    ]
)
WAREHOUSE_SCHEMA = StructType(
    [
        StructField("copy_batch", LongType()),
        StructField("feed_id", LongType()),
        StructField("date_for", DateType()),
        StructField("column_name", StringType()),
        StructField("delta", LongType()),
    ]
)
#: Received reports by day of receipt, and the last report of every feed, series and day.
LEDGER_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("date_for", DateType()),
        *[StructField(c, LongType()) for c in (
            "received", "redelivered", "rejected", "first_readings", "revisions", "confirmations")],
        StructField("oldest_day", DateType()),
        StructField("received_until", TimestampType()),
    ]
)
LAST_REPORTS_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("date_for", DateType()),
        StructField("series_code", StringType()),
        StructField("total", LongType()),
        StructField("reported_at", TimestampType()),
        StructField("report_id", LongType()),
    ]
)
#: The current reading of every feed, series and day with its difference.
READINGS_SCHEMA = StructType([*LAST_REPORTS_SCHEMA.fields, StructField("delta", LongType())])
RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feed_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("start_mark", DateType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("rows_loaded", LongType()),
    ]
)


def write_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd", mode: str = "errorifexists",
              quote_all: bool = True) -> None:
    """UTF-8 RFC 4180 CSV with a header, one file per partition, written by the executors.

    Quotes inside values are doubled.  With ``quote_all`` every field is quoted,
    so values holding a comma, a quote, white space or a line break always read
    back exactly; without it only values that need it for the parser are quoted.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", date_format)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read RFC 4180 header CSV files back with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def publish(df: DataFrame, path: str) -> None:
    """Publish a batch at a fixed location, replacing whatever was published there before."""
    write_csv(df, path, mode="overwrite")


def documents_from_batch(batch: DataFrame, written_at) -> DataFrame:
    """One document per (feed, day) of a long batch (feed_id, day, series_code, delta).

    The document id is derived from the feed and day, so re-running the same batch
    writes the same document.
    """
    date_text = F.date_format("day", "yyyy-MM-dd")
    return batch.groupBy("feed_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("series_code", "delta"))).alias("fields")
    ).select(
        F.substring(F.sha2(F.concat_ws("|", F.col("feed_id").cast("string"), date_text), 256), 1, 24).alias("doc_id"),
        "feed_id",
        date_text.alias("date_for"),
        "fields",
        F.lit(written_at).cast("timestamp").alias("written_at"),
    )
