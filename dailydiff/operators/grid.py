"""The core transform: running totals to non-negative day-over-day differences.

Input is long form: one row per group (a feed, a file, a mark ...), day and series
with the running total.  A group's *days* are its distinct reading days and its
*series* the codes seen on any of them; every (day, series) pair of the group is a
cell of the grid, and a missing or null reading counts as 0.

Rules kept from the legacy job:

* "previous" is the previous grid day of the group, not the previous calendar day,
  so growth across a missing day lands on the next present day;
* a drop gives 0 and the next difference is taken from the lowered total;
* a missing reading counts as 0, so the following day reports the whole total;
* the earliest day of a group gets 0.

How it scales: the grid is never built by pairing every day of a group with every
series of the group (one group can hold a third of all rows).  Instead each
series' own readings are sorted by day in a window partitioned by (group,
series), and the missing cells are generated from the gaps between consecutive
readings.  The only per-group structure is the day index, one row per group and
day, whose size is bounded by the calendar span: it is materialized once in the
checkpoint folder, counted, and broadcast only when below a fixed row limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailydiff.functions.values import non_negative_delta
from dailydiff.session import materialize_small

_IDX = "_grid_idx"
_N = "_grid_days"
_CELL_TYPE = (
    "struct<idx:bigint,total:bigint,reported:boolean,prev_total:bigint,prev_reported:boolean>"
)

# Day-index rows broadcast to the readings at most (one row per group and day,
# about 40 bytes each); above it the lookups are shuffle joins on (group, day).
BROADCAST_DAY_ROWS = 2_000_000


def day_index(days: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Distinct days per group with their position, previous day and day count.

    Columns: keys..., day, ``_grid_idx`` (0-based), ``prev_day``, ``_grid_days``.
    The window is partitioned by group; a group has one row per calendar day at
    most, so its size is bounded by the span of the data, not by its volume.
    """
    keys = list(keys)
    d = days.select(*keys, day).distinct()
    ordered = Window.partitionBy(*keys).orderBy(day)
    whole = Window.partitionBy(*keys)
    return d.select(
        *keys,
        day,
        (F.row_number().over(ordered) - 1).cast("bigint").alias(_IDX),
        F.lag(day).over(ordered).alias("prev_day"),
        F.count(F.lit(1)).over(whole).cast("bigint").alias(_N),
    )


def _checked_index(index: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the day index in the checkpoint folder and decide whether to broadcast it.

    The index is tiny next to the readings, so it is computed once, its lineage
    cut, and its row count checked before it is broadcast.
    """
    index = materialize_small(index)
    return index, index.count() <= BROADCAST_DAY_ROWS


def _cells(start: Column, stop: Column, first_prev: Column, first_reported: Column) -> Column:
    """Missing cells for indices start..stop (empty when start > stop).

    The first one inherits ``first_prev`` / ``first_reported`` from the reading
    before it; later ones follow a missing (zero, unreported) cell.
    """
    return F.when(
        start <= stop,
        F.transform(
            F.sequence(start, stop),
            lambda m: F.struct(
                m.alias("idx"),
                F.lit(0).cast("bigint").alias("total"),
                F.lit(False).alias("reported"),
                F.when(m == start, first_prev).otherwise(F.lit(0).cast("bigint")).alias("prev_total"),
                F.when(m == start, first_reported).otherwise(F.lit(False)).alias("prev_reported"),
            ),
        ),
    ).otherwise(F.array().cast(f"array<{_CELL_TYPE}>"))


def _neighbours(r: DataFrame, lookup: DataFrame, keys: list[str], day: str, series: str, value: str) -> DataFrame:
    """Each reading with its place among the group's days and its series' readings before and after it."""
    present = r.where(F.col(series).isNotNull()).join(
        lookup.select(*keys, day, _IDX, _N), keys + [day]
    )
    per_series = Window.partitionBy(*keys, series).orderBy(day)
    idx = F.col(_IDX)
    return present.select(
        *keys, day, series, value, _IDX, _N,
        F.lag(idx).over(per_series).alias("_pidx"),
        F.lag(value).over(per_series).alias("_praw"),
        F.lead(idx).over(per_series).alias("_nidx"),
    )


def reading_deltas(readings: DataFrame, keys: Sequence[str], day: str = "day", series: str = "series_code",
                   value: str = "total", days: DataFrame | None = None) -> DataFrame:
    """The differences of the cells that have a reading: keys..., day, series, delta.

    All other cells of the grid are 0, so sums need no more than these, however long the gaps are.
    """
    keys = list(keys)
    r = readings.select(*keys, day, series, F.col(value).cast("bigint").alias(value))
    index, small = _checked_index(day_index(days if days is not None else r, keys, day))
    placed = _neighbours(r, F.broadcast(index) if small else index, keys, day, series, value)
    zero = F.lit(0).cast("bigint")
    before = F.when(F.col("_pidx") == F.col(_IDX) - 1, F.coalesce("_praw", zero)).otherwise(zero)
    delta = F.when(F.col(_IDX) == 0, zero).otherwise(non_negative_delta(F.coalesce(value, zero), before))
    return placed.select(*keys, day, series, delta.alias("delta"))


def fill_gaps(deltas: DataFrame, days: DataFrame, keys: Sequence[str], day: str = "day",
              series: str = "series_code") -> DataFrame:
    """Every cell of the grid from the differences of its readings: keys..., day, series, delta.

    ``deltas`` is what :func:`reading_deltas` returns and ``days`` has the (keys, day) pairs of the
    grid.  A cell without a reading is 0.
    """
    keys = list(keys)
    index, small = _checked_index(day_index(days, keys, day))
    lookup = F.broadcast(index) if small else index
    idx = F.col(_IDX)

    def missing(start: Column, stop: Column) -> Column:
        zeros = F.transform(F.sequence(start, stop), lambda i: F.struct(i.alias("idx"), F.lit(0).cast("bigint").alias("delta")))
        return F.when(start <= stop, zeros).otherwise(F.array().cast("array<struct<idx:bigint,delta:bigint>>"))

    leading = missing(F.when(F.col("_pidx").isNull(), F.lit(0).cast("bigint")).otherwise(idx), idx - 1)
    following = missing(idx + 1, F.coalesce("_nidx", _N) - 1)
    own = F.array(F.struct(idx.alias("idx"), F.col("delta").alias("delta")))
    cells = _neighbours(deltas, lookup, keys, day, series, "delta").select(
        *keys, series, F.inline(F.concat(leading, own, following)))
    return cells.join(lookup.select(*keys, F.col(_IDX).alias("idx"), day), keys + ["idx"]).select(*keys, day, series, "delta")


def dense_grid(
    readings: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    series: str = "series_code",
    value: str = "total",
    days: DataFrame | None = None,
) -> DataFrame:
    """Every (group, day, series) cell with its total and the previous grid day's total.

    ``readings`` holds at most one row per (keys, day, series).  Rows whose series is
    null still make their day a grid day (an empty payload) without adding a series.
    ``days`` optionally gives the (keys, day) pairs of the readings from a cheaper
    source than the readings themselves.

    Output columns: keys..., day, series, total (0 when missing or null), reported
    (a reading with a non-null total exists), prev_day (previous grid day, null on
    the earliest), prev_total (the series' total on prev_day, null on the
    earliest) and prev_reported (the series had a non-null reading on prev_day).

    Plan: one window over each series' own readings, ordered by day, then one
    generator that emits the series' reading cells and the missing cells after
    each reading, then a lookup of each cell's day in the (broadcast) day index.
    """
    keys = list(keys)
    r = readings.select(*keys, day, series, F.col(value).cast("bigint").alias(value))
    index, small = _checked_index(day_index(days if days is not None else r, keys, day))
    lookup = F.broadcast(index) if small else index

    idx = F.col(_IDX)
    with_nbrs = _neighbours(r, lookup, keys, day, series, value)
    tot = F.coalesce(F.col(value), F.lit(0).cast("bigint"))
    follows_prev = F.col("_pidx") == idx - 1
    own = F.array(
        F.struct(
            idx.alias("idx"),
            tot.alias("total"),
            F.col(value).isNotNull().alias("reported"),
            F.when(idx == 0, F.lit(None).cast("bigint"))
            .when(follows_prev, F.coalesce(F.col("_praw"), F.lit(0).cast("bigint")))
            .otherwise(F.lit(0).cast("bigint"))
            .alias("prev_total"),
            F.coalesce(follows_prev & F.col("_praw").isNotNull(), F.lit(False)).alias("prev_reported"),
        )
    )
    leading = F.when(
        F.col("_pidx").isNull(),
        _cells(F.lit(0).cast("bigint"), idx - 1, F.lit(None).cast("bigint"), F.lit(False)),
    ).otherwise(F.array().cast(f"array<{_CELL_TYPE}>"))
    following = _cells(idx + 1, F.coalesce(F.col("_nidx"), F.col(_N)) - 1, tot, F.col(value).isNotNull())
    cells = with_nbrs.select(*keys, series, F.explode(F.concat(leading, own, following)).alias("c")).select(
        *keys, series, F.col("c.*")
    )
    return cells.join(
        lookup.select(*keys, F.col(_IDX).alias("idx"), day, "prev_day"), keys + ["idx"]
    ).select(
        *keys,
        day,
        series,
        "total",
        "reported",
        "prev_day",
        F.when(F.col("prev_day").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("prev_total")).alias(
            "prev_total"
        ),
        "prev_reported",
    )


def previous_reading(grid: DataFrame) -> DataFrame:
    """Add the signed difference ``diff = total - prev_total`` (null on the earliest day)."""
    return grid.withColumn("diff", F.col("total") - F.col("prev_total"))


def cumulative_to_delta(
    readings: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    series: str = "series_code",
    value: str = "total",
    days: DataFrame | None = None,
) -> DataFrame:
    """Non-negative daily differences of every series: keys..., day, series, delta."""
    grid = dense_grid(readings, keys, day, series, value, days)
    return grid.select(
        *keys, day, series, non_negative_delta(F.col("total"), F.col("prev_total")).alias("delta")
    )


def deltas_from_grid(grid: DataFrame, keys: Sequence[str], day: str = "day",
                     series: str = "series_code") -> DataFrame:
    """Project a :func:`dense_grid` result to its differences."""
    return grid.select(
        *keys, day, series, non_negative_delta(F.col("total"), F.col("prev_total")).alias("delta")
    )
