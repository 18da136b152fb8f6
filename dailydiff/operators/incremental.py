"""Incremental batches: from a feed's high-water mark to the new days' differences.

The order of steps matters and is kept here in one place:

1. keep readings on or after the mark, so the day *at* the mark (the anchor) is
   available as the previous value of the first new day;
2. difference the batch (:mod:`dailydiff.operators.grid`);
3. only then drop the anchor day.

Filtering ``day > mark`` before differencing would load the first new day as
all zeros.  When the anchor is absent from the batch that is exactly what
happens, and it is reported as ``anchor_missing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailydiff.operators.grid import cumulative_to_delta


def since_mark(readings: DataFrame, marks: DataFrame, keys=("feed_id",)) -> DataFrame:
    """Readings on or after each group's mark; ``marks`` has keys and ``mark`` (one row per group).

    The marks table has one row per feed, so it is broadcast to the readings.
    """
    keys = list(keys)
    m = F.broadcast(marks.select(*keys, "mark"))
    return readings.join(m, keys).where(F.col("day") >= F.col("mark"))


def batch_days(readings: DataFrame, marks: DataFrame, keys=("feed_id",)) -> DataFrame:
    """keys, day, mark, is_anchor: distinct batch days (the anchor included)."""
    keys = list(keys)
    b = since_mark(readings, marks, keys)
    return b.select(*keys, "day", "mark").distinct().withColumn("is_anchor", F.col("day") == F.col("mark"))


def batch_deltas(readings: DataFrame, marks: DataFrame, keys=("feed_id",),
                 days: DataFrame | None = None) -> DataFrame:
    """New days' differences: keys, day, series_code, delta, anchor_missing.

    ``marks`` carries keys, ``mark`` and ``latest_loaded`` (null when the target is
    empty).  anchor_missing is true on every row of a group whose target is not
    empty but whose batch has no reading day equal to the mark.  ``days``
    optionally gives the (keys, day) pairs of the readings from a cheaper source.
    """
    keys = list(keys)
    b = since_mark(readings, marks, keys).drop("mark")
    day_source = since_mark(days, marks, keys).drop("mark") if days is not None else None
    deltas = cumulative_to_delta(b, keys, days=day_source)
    info = batch_days(days if days is not None else readings, marks, keys).groupBy(*keys).agg(
        F.max(F.col("is_anchor").cast("int")).alias("has_anchor"), F.first("mark").alias("mark")
    )
    info = info.join(F.broadcast(marks.select(*keys, "latest_loaded")), keys).select(
        *keys, "mark", (F.col("latest_loaded").isNotNull() & (F.col("has_anchor") == 0)).alias("anchor_missing")
    )
    return (
        deltas.join(F.broadcast(info), keys)
        .where(F.col("day") != F.col("mark"))
        .select(*keys, "day", "series_code", "delta", "anchor_missing")
    )


def new_day_counts(days: DataFrame, marks: DataFrame, keys=("feed_id",)) -> DataFrame:
    """keys, mark, new_days (distinct days after the mark), has_anchor, first_new_day.

    ``days`` holds keys and ``day`` (one row per candidate day, duplicates allowed).
    Every group of ``marks`` appears, with 0 new days when it has none.
    """
    keys = list(keys)
    d = days.select(*keys, "day").distinct().join(F.broadcast(marks.select(*keys, "mark")), keys)
    agg = d.groupBy(*keys).agg(
        F.count_if(F.col("day") > F.col("mark")).alias("new_days"),
        F.max((F.col("day") == F.col("mark")).cast("int")).alias("has_anchor"),
        F.min(F.when(F.col("day") > F.col("mark"), F.col("day"))).alias("first_new_day"),
    )
    return marks.select(*keys, "mark").join(agg, keys, "left").select(
        *keys,
        "mark",
        F.coalesce("new_days", F.lit(0).cast("bigint")).alias("new_days"),
        F.coalesce(F.col("has_anchor") == 1, F.lit(False)).alias("has_anchor"),
        "first_new_day",
    )
