"""Feed settings (``feeds``) and the code-to-column mapping (``series_map``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailydiff.functions.values import DEFAULT_START


def feed_start(feeds: DataFrame) -> DataFrame:
    """feed_id, start: the feed's first day to load (2020-01-01 when unset)."""
    return feeds.select("feed_id", F.coalesce("start_date", F.lit(DEFAULT_START)).alias("start"))


def rows_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds that deliver individual report rows."""
    return feeds.where(F.col("format") == "rows")


def json_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds that deliver whole JSON snapshot files."""
    return feeds.where(F.col("format") == "json")


def column_mapping(series_map: DataFrame) -> DataFrame:
    """Resolve each feed's code to its target column name and position.

    The row with the greatest ``added_on`` wins (ties: greatest ``series_id``).
    ``column_name`` is trimmed and falls back to the code when null.  ``remapped``
    is true when the pair has more than one mapping row.
    """
    winner = F.max_by(
        F.struct("column_name", "position"), F.struct("added_on", "series_id")
    )
    return (
        series_map.groupBy("feed_id", "code")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("n"))
        .select(
            "feed_id",
            "code",
            F.coalesce(F.trim(F.col("w.column_name")), F.col("code")).alias("column_name"),
            F.col("w.position").alias("position"),
            (F.col("n") > 1).alias("remapped"),
            F.col("w.column_name").isNull().alias("name_missing"),
        )
    )


def column_mapping_resolution(series_map: DataFrame) -> DataFrame:
    """The resolved mapping: feed_id, code, column_name, position, remapped."""
    return column_mapping(series_map).drop("name_missing")


def unmapped_codes(series_map: DataFrame, clean: DataFrame) -> DataFrame:
    """Reported codes the mapping cannot name: kind 'missing' or 'null_name', with reading counts."""
    readings = clean.groupBy("feed_id", F.col("series_code").alias("code")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    mapping = column_mapping(series_map).select("feed_id", "code", "name_missing")
    return (
        readings.join(mapping, ["feed_id", "code"], "left")
        .where(F.col("name_missing").isNull() | F.col("name_missing"))
        .select(
            "feed_id",
            "code",
            F.when(F.col("name_missing").isNull(), F.lit("missing")).otherwise(F.lit("null_name")).alias("kind"),
            "readings",
        )
    )


def case_conflicting_codes(series_map: DataFrame) -> DataFrame:
    """Codes of a feed that differ only in letter case: feed_id, folded, variants (sorted)."""
    pairs = series_map.select("feed_id", "code").distinct()
    return (
        pairs.groupBy("feed_id", F.lower("code").alias("folded"))
        .agg(F.sort_array(F.collect_list("code")).alias("variants"))
        .where(F.size("variants") >= 2)
    )


def feed_column_order(series_map: DataFrame) -> DataFrame:
    """feed_id, column_name, position: the target's column order per feed."""
    w = Window.partitionBy("feed_id", "column_name").orderBy(F.col("position"))
    m = column_mapping(series_map)
    return m.select("feed_id", "column_name", "position", F.row_number().over(w).alias("rn")) \
        .where("rn = 1").drop("rn")


def warehouse_raw_code_columns(series_map: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """Warehouse columns named by a raw code whose mapping names another column.

    Such rows were loaded without the code-to-column mapping, so one series is
    split over two columns.  One row per feed and raw column: rows, days, and the
    column the mapping names (mapped_to).
    """
    mapping = column_mapping(series_map).where(~F.col("name_missing")).select(
        "feed_id", F.col("code").alias("column_name"), F.col("column_name").alias("mapped_to")
    ).where(F.col("column_name") != F.col("mapped_to"))
    return (
        warehouse_rows.join(mapping, ["feed_id", "column_name"])
        .groupBy("feed_id", "column_name", "mapped_to")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("date_for").alias("days"))
    )
