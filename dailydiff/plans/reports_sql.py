"""Reference SQL (DuckDB dialect) for the report-row jobs.

Each constant states, as plain SQL over the input tables registered as views under
their own names, what the Spark job of the same name returns.  The densified grid
is built here the obvious way (days cross series), which is what the tests compare
the series-partitioned Spark plan with.
"""

VALID_REPORTS_CTE = r"""
valid AS (
  SELECT feed_id,
         trim(series_code, ' ') AS series_code,
         CAST(report_date AS DATE) AS day,
         CASE WHEN trim(total, ' ') IS NULL OR trim(total, ' ') = '' THEN NULL
              ELSE CAST(regexp_extract(trim(total, ' '), '^([0-9]+)(\.0+)?$', 1) AS BIGINT) END AS total,
         report_id, reported_at
  FROM count_reports
  WHERE regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL
    AND (total IS NULL OR trim(total, ' ') = '' OR regexp_full_match(trim(total, ' '), '[0-9]+(\.0+)?'))
)"""

CLEAN_CTE = VALID_REPORTS_CTE + r""",
clean AS (
  SELECT feed_id, series_code, day, total, report_id, reported_at FROM valid
  QUALIFY row_number() OVER (PARTITION BY feed_id, series_code, day
                             ORDER BY reported_at DESC, report_id DESC) = 1
)"""

GRID_CTE = CLEAN_CTE + r""",
rows_readings AS (
  SELECT c.* FROM clean c JOIN feeds f USING (feed_id)
  WHERE f.format = 'rows' AND c.day >= coalesce(f.start_date, DATE '2020-01-01')
),
grid_days AS (SELECT DISTINCT feed_id, day FROM rows_readings),
grid_series AS (SELECT DISTINCT feed_id, series_code FROM rows_readings),
grid AS (
  SELECT d.feed_id, d.day, s.series_code,
         coalesce(r.total, 0) AS total,
         (r.total IS NOT NULL) AS reported
  FROM grid_days d JOIN grid_series s USING (feed_id)
  LEFT JOIN rows_readings r ON r.feed_id = d.feed_id AND r.day = d.day AND r.series_code = s.series_code
),
lookup AS (
  SELECT feed_id, day, series_code, total, reported,
         lag(day) OVER w AS prev_day,
         lag(total) OVER w AS prev_total,
         lag(reported) OVER w AS prev_reported
  FROM grid
  WINDOW w AS (PARTITION BY feed_id, series_code ORDER BY day)
),
deltas AS (
  SELECT feed_id, day, series_code,
         CAST(CASE WHEN prev_total IS NULL THEN 0 ELSE greatest(total - prev_total, 0) END AS BIGINT) AS delta
  FROM lookup
)"""

QUARANTINE_BAD_REPORTS_SQL = r"""
WITH d AS (SELECT * FROM count_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1),
c AS (
  SELECT *,
    coalesce(regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL, false) AS date_ok,
    (total IS NULL OR trim(total, ' ') = '' OR regexp_full_match(trim(total, ' '), '[0-9]+(\.0+)?')) AS total_ok
  FROM d
)
SELECT report_id, feed_id, report_date, total,
       CASE WHEN NOT date_ok THEN 'bad_date' ELSE 'bad_total' END AS reason
FROM c WHERE NOT date_ok OR NOT total_ok
"""

CLEAN_COUNT_REPORTS_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

DENSE_DAY_SERIES_GRID_SQL = "WITH " + GRID_CTE + "\nSELECT feed_id, day, series_code, total, reported FROM grid"

PREVIOUS_READING_LOOKUP_SQL = "WITH " + GRID_CTE + r"""
SELECT feed_id, day, series_code, total, prev_day, prev_total, total - prev_total AS diff FROM lookup"""

REPORT_DELTAS_FULL_SQL = "WITH " + GRID_CTE + "\nSELECT * FROM deltas"

FEED_DAILY_TOTALS_SQL = "WITH " + GRID_CTE + r"""
SELECT g.feed_id, g.day, CAST(sum(d.delta) AS BIGINT) AS new_total, count(*) AS series,
       count(*) FILTER (WHERE g.reported) AS reported
FROM grid g JOIN deltas d USING (feed_id, day, series_code)
GROUP BY g.feed_id, g.day"""

WEEKLY_SERIES_DELTAS_SQL = "WITH " + GRID_CTE + r"""
SELECT feed_id, series_code, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(sum(delta) AS BIGINT) AS weekly_delta, count(*) AS days
FROM deltas GROUP BY ALL"""

ROLLING_7DAY_AVERAGE_SQL = "WITH " + GRID_CTE + r"""
SELECT a.feed_id, a.day, a.series_code,
       CAST(sum(b.delta) AS DOUBLE) / 7.0 AS avg_7d, CAST(count(*) AS INTEGER) AS grid_days
FROM deltas a JOIN deltas b
  ON a.feed_id = b.feed_id AND a.series_code = b.series_code AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.feed_id, a.day, a.series_code"""

TOP_SERIES_BY_GROWTH_SQL = "WITH " + GRID_CTE + r""",
g AS (SELECT feed_id, series_code, CAST(sum(delta) AS BIGINT) AS growth FROM deltas GROUP BY ALL)
SELECT feed_id, CAST(rank AS INTEGER) AS rank, series_code, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY growth DESC, series_code) AS rank FROM g
) WHERE rank <= 10"""

SERIES_DROP_EVENTS_SQL = "WITH " + GRID_CTE + r"""
SELECT feed_id, day, series_code, prev_total, total, prev_total - total AS "drop"
FROM lookup WHERE total < prev_total AND reported AND prev_reported"""

REPORTING_GAPS_SQL = "WITH " + GRID_CTE + r""",
t AS (
  SELECT *, sum(CAST(reported AS INTEGER)) OVER w AS seen,
         lead(day) OVER w AS next_day, lead(reported) OVER w AS next_reported
  FROM grid WINDOW w AS (PARTITION BY feed_id, series_code ORDER BY day)
),
runs AS (
  SELECT feed_id, series_code, seen, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days,
         arg_max(next_day, day) AS resume_day, bool_or(next_reported AND next_day IS NOT NULL) AS resumes
  FROM t WHERE NOT reported AND seen > 0 GROUP BY ALL
)
SELECT feed_id, series_code, gap_start, gap_end, gap_days, resume_day FROM runs
WHERE resumes AND resume_day IS NOT NULL"""

SERIES_TREND_FIT_SQL = "WITH " + GRID_CTE + r""",
last_days AS (
  SELECT feed_id, day FROM grid_days
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY day DESC) <= 28
),
x AS (
  SELECT feed_id, day, CAST(day - min(day) OVER (PARTITION BY feed_id) AS DOUBLE) AS x FROM last_days
),
p AS (SELECT d.feed_id, d.series_code, x.x, CAST(d.delta AS DOUBLE) AS y FROM deltas d JOIN x USING (feed_id, day)),
f AS (
  SELECT feed_id, series_code, CAST(count(*) AS INTEGER) AS points,
         regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
         var_pop(y) AS vy
  FROM p GROUP BY ALL
)
SELECT feed_id, series_code, points, slope,
       CASE WHEN slope IS NOT NULL THEN intercept END AS intercept,
       CASE WHEN slope IS NOT NULL AND vy > 0 THEN r2 END AS r2
FROM f"""

REVISION_AUDIT_SQL = "WITH " + VALID_REPORTS_CTE + r""",
v AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY report_id) = 1),
o AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, series_code, day ORDER BY reported_at, report_id) AS r1,
            row_number() OVER (PARTITION BY feed_id, series_code, day ORDER BY reported_at DESC, report_id DESC) AS r2
  FROM v
)
SELECT feed_id, series_code, day, count(DISTINCT report_id) AS reports,
       max(total) FILTER (WHERE r1 = 1) AS first_total,
       max(total) FILTER (WHERE r2 = 1) AS final_total,
       (epoch_us(max(reported_at)) - epoch_us(min(reported_at))) / 3.6e9 AS revised_after_hours
FROM o GROUP BY ALL HAVING count(DISTINCT report_id) >= 2"""

LATE_REPORT_LAG_STATS_SQL = r"""
WITH d AS (SELECT * FROM count_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1),
l AS (
  SELECT feed_id,
         (epoch_us(reported_at) - epoch_us(CAST(CAST(report_date AS DATE) AS TIMESTAMP))) / 3.6e9 AS lag
  FROM d
  WHERE regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL
)
SELECT feed_id, count(*) AS reports, max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours,
       count(*) FILTER (WHERE lag > 48) AS late_reports
FROM l GROUP BY feed_id"""

APPROX_DISTINCT_SERIES_PER_DAY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT day, count(DISTINCT (feed_id, series_code)) AS series_estimate FROM clean WHERE total IS NOT NULL GROUP BY day"""

MARKS_CTE = r"""
doc_latest AS (
  SELECT feed_id, max(CAST(date_for AS DATE)) AS latest FROM doc_store WHERE date_for IS NOT NULL GROUP BY feed_id
),
wh_latest AS (
  SELECT feed_id, max(date_for) AS latest FROM warehouse_rows WHERE date_for IS NOT NULL GROUP BY feed_id
),
marks AS (
  SELECT f.feed_id, f.target_kind, f.format,
         CASE WHEN f.target_kind = 'documents' THEN d.latest ELSE w.latest END AS latest_loaded,
         coalesce(CASE WHEN f.target_kind = 'documents' THEN d.latest ELSE w.latest END,
                  f.start_date, DATE '2020-01-01') AS mark
  FROM feeds f LEFT JOIN doc_latest d USING (feed_id) LEFT JOIN wh_latest w USING (feed_id)
)"""

FEED_HIGH_WATER_MARKS_SQL = "WITH " + MARKS_CTE + r"""
SELECT feed_id, target_kind, latest_loaded, mark FROM marks"""

NEW_DAYS_SINCE_MARK_SQL = "WITH " + CLEAN_CTE + "," + MARKS_CTE + r"""
SELECT DISTINCT c.feed_id, c.day, c.day = m.mark AS is_anchor
FROM clean c JOIN marks m USING (feed_id)
WHERE m.format = 'rows' AND c.day >= m.mark"""

BATCH_SERIES_DISCOVERY_SQL = "WITH " + CLEAN_CTE + "," + MARKS_CTE + r"""
SELECT c.feed_id, c.series_code, min(c.day) AS first_day, count(DISTINCT c.day) AS days_present
FROM clean c JOIN marks m USING (feed_id)
WHERE m.format = 'rows' AND c.day >= m.mark GROUP BY ALL"""

REPORTS_INCREMENTAL_LOAD_SQL = "WITH " + CLEAN_CTE + "," + MARKS_CTE + r""",
b AS (
  SELECT c.feed_id, c.day, c.series_code, c.total, m.mark, m.latest_loaded
  FROM clean c JOIN marks m USING (feed_id) WHERE m.format = 'rows' AND c.day >= m.mark
),
bd AS (SELECT DISTINCT feed_id, day FROM b),
bs AS (SELECT DISTINCT feed_id, series_code FROM b),
info AS (
  SELECT feed_id, any_value(mark) AS mark,
         any_value(latest_loaded) IS NOT NULL AND NOT bool_or(day = mark) AS anchor_missing
  FROM b GROUP BY feed_id
),
g AS (
  SELECT d.feed_id, d.day, s.series_code, coalesce(b.total, 0) AS total
  FROM bd d JOIN bs s USING (feed_id)
  LEFT JOIN b ON b.feed_id = d.feed_id AND b.day = d.day AND b.series_code = s.series_code
),
dl AS (
  SELECT feed_id, day, series_code,
         CAST(coalesce(greatest(total - lag(total) OVER (PARTITION BY feed_id, series_code ORDER BY day), 0), 0) AS BIGINT) AS delta
  FROM g
)
SELECT dl.feed_id, dl.day, dl.series_code, dl.delta, info.anchor_missing
FROM dl JOIN info USING (feed_id) WHERE dl.day <> info.mark"""

UNMAPPED_CODES_SQL = "WITH " + CLEAN_CTE + r""",
m AS (
  SELECT feed_id, code, column_name FROM series_map
  QUALIFY row_number() OVER (PARTITION BY feed_id, code ORDER BY added_on DESC, series_id DESC) = 1
),
r AS (SELECT feed_id, series_code AS code, count(*) AS readings FROM clean GROUP BY ALL)
SELECT r.feed_id, r.code, CASE WHEN m.code IS NULL THEN 'missing' ELSE 'null_name' END AS kind, r.readings
FROM r LEFT JOIN m ON m.feed_id = r.feed_id AND m.code = r.code
WHERE m.code IS NULL OR m.column_name IS NULL"""

APPROX_HEAVY_SERIES_SQL = "WITH " + GRID_CTE + r""",
g AS (SELECT feed_id, series_code, CAST(sum(delta) AS BIGINT) AS growth FROM deltas GROUP BY ALL)
SELECT feed_id, series_code, growth AS growth_estimate FROM g
WHERE growth >= 0.01 * (SELECT sum(growth) FROM g)"""
