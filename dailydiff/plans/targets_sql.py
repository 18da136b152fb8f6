"""Reference SQL (DuckDB dialect) for the target, mapping, run-log and load jobs."""

from dailydiff.plans.reports_sql import CLEAN_CTE, GRID_CTE, MARKS_CTE

DOC_STORE_LATEST_DATE_SQL = r"""
SELECT feed_id, date_for, doc_id, written_at FROM doc_store WHERE date_for IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id
                           ORDER BY CAST(date_for AS DATE) DESC, written_at DESC, doc_id DESC) = 1"""

WAREHOUSE_LATEST_DATE_SQL = r"""
WITH w AS (SELECT * FROM warehouse_rows WHERE date_for IS NOT NULL),
l AS (SELECT feed_id, max(date_for) AS latest FROM w GROUP BY feed_id)
SELECT l.feed_id, l.latest, count(*) AS rows, count(DISTINCT w.copy_batch) AS batches
FROM l JOIN w ON w.feed_id = l.feed_id AND w.date_for = l.latest GROUP BY l.feed_id, l.latest"""

DOC_STORE_FLATTEN_SQL = r"""
SELECT doc_id, feed_id, date_for, e.key AS code, e.value AS delta
FROM (SELECT doc_id, feed_id, date_for, unnest(map_entries(fields)) AS e FROM doc_store)"""

DOC_STORE_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT feed_id, date_for, doc_id, written_at,
         CAST(list_sort(map_entries(fields)) AS VARCHAR) AS canon
  FROM doc_store WHERE date_for IS NOT NULL
)
SELECT feed_id, date_for, count(*) AS docs, count(DISTINCT canon) = 1 AS same_fields,
       arg_max(doc_id, (written_at, doc_id)) AS keep_doc_id
FROM d GROUP BY feed_id, date_for HAVING count(*) >= 2"""

WAREHOUSE_DUPLICATE_BATCHES_SQL = r"""
WITH w AS (SELECT * FROM warehouse_rows WHERE date_for IS NOT NULL),
trip AS (SELECT feed_id, date_for, max(n) AS max_n FROM (
  SELECT feed_id, date_for, column_name, delta, copy_batch, count(*) AS n FROM w GROUP BY ALL) GROUP BY ALL),
agg AS (
  SELECT feed_id, date_for, count(*) AS rows,
         count(DISTINCT (column_name, delta)) AS distinct_rows,
         count(DISTINCT copy_batch) AS batches
  FROM w GROUP BY ALL
)
SELECT a.feed_id, a.date_for, a.rows, a.distinct_rows, a.rows - a.distinct_rows AS excess_rows, a.batches
FROM agg a JOIN trip t USING (feed_id, date_for) WHERE t.max_n > 1 OR a.batches > 1"""

COLUMN_MAPPING_RESOLUTION_SQL = r"""
SELECT feed_id, code, coalesce(trim(column_name, ' '), code) AS column_name, position,
       count(*) OVER (PARTITION BY feed_id, code) > 1 AS remapped
FROM series_map
QUALIFY row_number() OVER (PARTITION BY feed_id, code ORDER BY added_on DESC, series_id DESC) = 1"""

CASE_CONFLICTING_CODES_SQL = r"""
SELECT feed_id, lower(code) AS folded, list_sort(list(DISTINCT code)) AS variants
FROM (SELECT DISTINCT feed_id, code FROM series_map)
GROUP BY feed_id, lower(code) HAVING count(DISTINCT code) >= 2"""

RUN_RETRY_SUMMARY_SQL = r"""
WITH last AS (
  SELECT * FROM load_runs QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY started_at DESC, run_id DESC) = 1
),
rm AS (
  SELECT feed_id, count(*) FILTER (WHERE n > 1) AS retried_marks FROM (
    SELECT feed_id, start_mark, count(*) AS n FROM load_runs WHERE start_mark IS NOT NULL GROUP BY ALL
  ) GROUP BY feed_id
),
agg AS (
  SELECT feed_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed,
         CAST(sum(rows_loaded) FILTER (WHERE status = 'succeeded') AS BIGINT) AS loaded_rows
  FROM load_runs GROUP BY feed_id
)
SELECT a.feed_id, a.attempts, a.failed, coalesce(rm.retried_marks, 0) AS retried_marks,
       l.status AS last_status, l.start_mark AS last_start_mark, l.started_at AS last_started_at,
       l.finished_at IS NULL AS unfinished, a.loaded_rows
FROM agg a JOIN last l USING (feed_id) LEFT JOIN rm USING (feed_id)"""

TARGET_RECONCILIATION_SQL = "WITH " + CLEAN_CTE + "," + MARKS_CTE + r""",
rr AS (
  SELECT c.feed_id, c.day, c.series_code, c.total FROM clean c JOIN feeds f USING (feed_id)
  WHERE f.format = 'rows' AND c.day >= coalesce(f.start_date, DATE '2020-01-01')
),
gd AS (SELECT DISTINCT feed_id, day FROM rr),
gs AS (SELECT DISTINCT feed_id, series_code FROM rr),
g AS (
  SELECT d.feed_id, d.day, s.series_code, coalesce(r.total, 0) AS total
  FROM gd d JOIN gs s USING (feed_id)
  LEFT JOIN rr r ON r.feed_id = d.feed_id AND r.day = d.day AND r.series_code = s.series_code
),
dl AS (
  SELECT g.feed_id, g.day, coalesce(greatest(total - lag(total) OVER (PARTITION BY g.feed_id, series_code ORDER BY g.day), 0), 0) AS delta
  FROM g
),
expected AS (
  SELECT dl.feed_id, dl.day, CAST(sum(delta) AS BIGINT) AS expected
  FROM dl JOIN feeds f USING (feed_id) JOIN marks m USING (feed_id)
  WHERE dl.day <> coalesce(f.start_date, DATE '2020-01-01') AND dl.day <= m.latest_loaded
  GROUP BY ALL
),
doc AS (
  SELECT d.feed_id, CAST(d.date_for AS DATE) AS day,
         CAST(coalesce(list_sum(list_transform(map_values(d.fields), lambda x: coalesce(x, 0))), 0) AS BIGINT) AS stored
  FROM doc_store d JOIN feeds f USING (feed_id)
  WHERE f.format = 'rows' AND f.target_kind = 'documents' AND d.date_for IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.feed_id, d.date_for ORDER BY d.written_at DESC, d.doc_id DESC) = 1
),
wh AS (
  SELECT w.feed_id, w.date_for AS day, CAST(sum(w.delta) AS BIGINT) AS stored
  FROM (SELECT DISTINCT * FROM warehouse_rows) w JOIN feeds f USING (feed_id)
  WHERE f.format = 'rows' AND f.target_kind <> 'documents' AND w.date_for IS NOT NULL
  GROUP BY ALL
),
stored AS (SELECT * FROM doc UNION ALL SELECT * FROM wh)
SELECT coalesce(e.feed_id, s.feed_id) AS feed_id, coalesce(e.day, s.day) AS day, e.expected, s.stored
FROM expected e FULL OUTER JOIN stored s ON e.feed_id = s.feed_id AND e.day = s.day
WHERE e.expected IS DISTINCT FROM s.stored"""

EXPORT_DELTAS_CSV_SQL = "WITH " + GRID_CTE + "\nSELECT * FROM deltas"
STREAM_REPORTS_TO_DELTAS_SQL = EXPORT_DELTAS_CSV_SQL

STREAM_REPORT_COUNTS_WATERMARKED_SQL = r"""
WITH d AS (SELECT * FROM count_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1),
r AS (
  SELECT report_id, feed_id, CAST(report_date AS DATE) AS rd, reported_at FROM d
  WHERE regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL
),
o AS (
  SELECT *, max(rd) OVER (ORDER BY reported_at, report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM r
)
SELECT feed_id, rd AS report_date,
       count(*) FILTER (WHERE prior IS NULL OR rd >= prior - 3) AS kept,
       count(*) FILTER (WHERE rd < prior - 3) AS dropped
FROM o GROUP BY ALL HAVING count(*) FILTER (WHERE prior IS NULL OR rd >= prior - 3) > 0"""

PUBLISH_LATEST_BATCH_SQL = "WITH " + CLEAN_CTE + "," + MARKS_CTE + r""",
b AS (
  SELECT c.feed_id, c.day, c.series_code, c.total, m.mark
  FROM clean c JOIN marks m USING (feed_id)
  WHERE m.format = 'rows' AND m.target_kind = 'warehouse' AND c.day >= m.mark
),
bd AS (SELECT DISTINCT feed_id, day, mark FROM b),
bs AS (SELECT DISTINCT feed_id, series_code FROM b),
g AS (
  SELECT d.feed_id, d.day, d.mark, s.series_code, coalesce(b.total, 0) AS total
  FROM bd d JOIN bs s USING (feed_id)
  LEFT JOIN b ON b.feed_id = d.feed_id AND b.day = d.day AND b.series_code = s.series_code
),
dl AS (
  SELECT feed_id, day, mark, series_code,
         CAST(coalesce(greatest(total - lag(total) OVER (PARTITION BY feed_id, series_code ORDER BY day), 0), 0) AS BIGINT) AS delta
  FROM g
)
SELECT feed_id, day, series_code, delta FROM dl WHERE day <> mark"""

WAREHOUSE_RAW_CODE_COLUMNS_SQL = r"""
WITH m AS (
  SELECT feed_id, code, trim(column_name, ' ') AS mapped_to FROM series_map
  QUALIFY row_number() OVER (PARTITION BY feed_id, code ORDER BY added_on DESC, series_id DESC) = 1
)
SELECT w.feed_id, w.column_name, m.mapped_to, count(*) AS rows, count(DISTINCT w.date_for) AS days
FROM warehouse_rows w JOIN m ON m.feed_id = w.feed_id AND m.code = w.column_name
WHERE m.mapped_to IS NOT NULL AND m.mapped_to <> w.column_name
GROUP BY ALL"""
