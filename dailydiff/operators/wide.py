"""Long form to the wide layout (one column per series) and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(long: DataFrame, keys: Sequence[str], series: str, value: str, names: Sequence[str]) -> DataFrame:
    """Pivot ``value`` into one column per name in ``names`` (a fixed, declared column list).

    The column list is passed in, so the plan never collects the distinct series;
    keys that differ only in case must be resolved before pivoting.
    """
    keys = list(keys)
    wide = long.groupBy(*keys).pivot(series, list(names)).agg(F.first(value))
    return wide.select(*keys, *[F.col(n).cast("bigint").alias(n) for n in names])


def to_long(wide: DataFrame, keys: Sequence[str], series: str = "series_code", value: str = "total") -> DataFrame:
    """Unpivot every non-key column into (series, value) rows."""
    keys = list(keys)
    measures = [c for c in wide.columns if c not in keys]
    return wide.unpivot(keys, measures, series, value)
