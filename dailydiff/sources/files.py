"""Readers and writers for raw files and SQL tables, so feeds and targets can live outside Parquet.

* Raw snapshot files (whole JSON documents in object storage) are read as bytes
  with the ``binaryFile`` source and shaped like the ``snapshots`` table, so the
  same tokenizer and rules apply.
* Wide running-total CSV files are read with a header, trimmed cells and either
  inferred or declared types.
* Schemaless documents (one JSON object per line) are read with a declared or
  inferred schema; fields a document lacks read as null.
* SQL tables are read and appended through Spark's JDBC source; the mark query
  can be pushed to the database with the ``query`` option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_snapshot_files(spark: SparkSession, uri: str, feed_id: int, glob: str = "*.json") -> DataFrame:
    """Raw JSON snapshot files below ``uri`` as snapshot rows of one feed.

    Columns as in the ``snapshots`` table: snapshot_id (a stable 63-bit hash of the
    path and modification time), feed_id, object_key (the path), arrived_at (the
    file's modification time) and body (the bytes, undecoded; the feed's declared
    encoding is applied by the tokenizer).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(uri)
    return files.select(
        F.xxhash64("path", "modificationTime").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("snapshot_id"),
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        F.col("path").alias("object_key"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("content").alias("body"),
    )


def read_wide_csv(spark: SparkSession, uri: str, schema: StructType | str | None = None,
                  trim: bool = True) -> DataFrame:
    """A header CSV of running totals: declared types when ``schema`` is given, else inferred."""
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .option("dateFormat", "yyyy-MM-dd")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(uri)


def read_documents(spark: SparkSession, uri: str, schema: StructType | str | None = None,
                   fmt: str = "json") -> DataFrame:
    """A schemaless document collection (JSON lines by default); absent fields read as null."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def write_documents(df: DataFrame, uri: str, mode: str = "append") -> None:
    """Write rows as JSON-lines documents; null fields are left out of each document."""
    df.write.mode(mode).option("ignoreNullFields", True).json(uri)


def read_sql_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                   properties: dict | None = None) -> DataFrame:
    """A SQL table (``table``) or the result of a query pushed to the database (``query``)."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    return reader.option("dbtable", table).load()


def latest_date_query(table: str, date_column: str, key_column: str = "feed_id") -> str:
    """SQL that lets the database compute each key's latest date (one row per key comes back)."""
    return f'SELECT "{key_column}", MAX("{date_column}") AS latest_loaded FROM {table} GROUP BY "{key_column}"'


def append_sql_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a SQL table by column name, in batches from every partition."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
