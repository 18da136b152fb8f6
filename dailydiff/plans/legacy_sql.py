"""Reference SQL (DuckDB dialect) for the legacy wide-table jobs."""

# The legacy table's district columns, in their input order.
LEGACY_CODES = (
    "to for by all au cg hm oe al gl od fb zr gi ld eo ua vs cr de "
    "ai ei gv hn kg oo dr mc vn zj gz uh og zn mp vo hj nk bi unknown"
).split()
LEGACY_COLUMNS = [f"cases_{c}" for c in LEGACY_CODES]

_IN = ", ".join(f'"{c}"' for c in LEGACY_COLUMNS)

_CELL = r"""CAST(CASE WHEN trim({c}, ' ') IS NULL OR trim({c}, ' ') = '' THEN NULL
     ELSE regexp_extract(trim({c}, ' '), '^([0-9]+)(\.0+)?$', 1) END AS BIGINT)"""

READ_LEGACY_WIDE_TYPED_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM legacy_wide),
u AS (FROM d UNPIVOT INCLUDE NULLS (raw FOR code IN (""" + _IN + r""")))
SELECT CAST(date_for AS DATE) AS date_for, code, """ + _CELL.format(c="raw") + r""" AS total FROM u"""

LEGACY_DELTAS_LONG_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM legacy_wide),
k AS (SELECT * FROM d WHERE date_for IN (SELECT date_for FROM d GROUP BY date_for HAVING count(*) = 1)),
u AS (FROM k UNPIVOT INCLUDE NULLS (raw FOR code IN (""" + _IN + r"""))),
t AS (SELECT CAST(date_for AS DATE) AS date_for, code, coalesce(""" + _CELL.format(c="raw") + r""", 0) AS total FROM u)
SELECT date_for, code,
       CAST(coalesce(greatest(total - lag(total) OVER (PARTITION BY code ORDER BY date_for), 0), 0) AS BIGINT) AS delta
FROM t"""

_PIVOT = ",\n".join(
    f"  max(delta) FILTER (WHERE code = '{c}') AS \"{c}\"" for c in LEGACY_COLUMNS
)

LEGACY_WIDE_CSV_DELTAS_SQL = (
    "WITH l AS (" + LEGACY_DELTAS_LONG_SQL + ")\nSELECT date_for,\n" + _PIVOT + "\nFROM l GROUP BY date_for"
)

BULK_APPEND_BY_POSITION_SQL = (
    "WITH w AS (" + LEGACY_WIDE_CSV_DELTAS_SQL + ")\n"
    + "SELECT date_for, "
    + ", ".join(f"\"{c}\" AS c{i:02d}" for i, c in enumerate(LEGACY_COLUMNS, 1))
    + " FROM w CROSS JOIN (VALUES (1), (2)) AS copies(n)"
)
