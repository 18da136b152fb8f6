"""Scalar column functions: strict dates, whole numbers written as text, clamping.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day loaded when a feed names no start date and its target is empty.
DEFAULT_START = _dt.date(2020, 1, 1)

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_WHOLE_SHAPE = r"^([0-9]+)(\.0+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_date(c) -> Column:
    """True when the string is a real calendar date written exactly ``yyyy-MM-dd``.

    Zero padding is required (``2021-4-7`` is not readable), as is a real day
    (``2021-02-30`` is not).  Null input gives null.  Once the shape is fixed, a
    plain cast to date is exact and much cheaper than pattern-based parsing.
    """
    c = _col(c)
    return c.rlike(_DATE_SHAPE) & c.try_cast("date").isNotNull()


def parse_date_strict(c) -> Column:
    """``yyyy-MM-dd`` string to date; null when it is not readable."""
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def whole_number_text_ok(c) -> Column:
    """True when trimmed text is null, empty, or digits optionally followed by ``.0...``."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | t.rlike(_WHOLE_SHAPE)


def whole_number_value(c) -> Column:
    """Trimmed whole-number text as BIGINT (``104.0`` reads as 104); null when empty.

    Only meaningful where :func:`whole_number_text_ok` holds; other text gives null.
    """
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, _WHOLE_SHAPE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def whole_number_or_fail(c, what: str = "cell") -> Column:
    """Like :func:`whole_number_value`, but any other text fails the job."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("bigint"))
        .when(t.rlike(_WHOLE_SHAPE), whole_number_value(t))
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)).cast("bigint"))
    )


def non_negative_delta(total: Column, previous: Column) -> Column:
    """``max(total - previous, 0)``; 0 when there is no previous value.

    A drop (a recording error) gives 0, never a negative difference.
    """
    return F.when(previous.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.greatest(total - previous, F.lit(0).cast("bigint"))
    )


def week_start(day) -> Column:
    """The Monday on or before ``day`` (ISO week start)."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
