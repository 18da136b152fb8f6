"""Every job that plain SQL can state is compared with its reference SQL, row for row,
on the smallest scale and on the copy of the tables with nulls, repeats and repeated keys."""

import pytest

from compare import diff, duck
from dailydiff.plans import (jobs, legacy, legacy_sql, repairs, repairs_sql, reports, reports_sql, streams, targets,
                             targets_sql)

CASES = {
    "quarantine_bad_reports": (reports.quarantine_bad_reports, reports_sql.QUARANTINE_BAD_REPORTS_SQL),
    "clean_count_reports": (reports.clean_count_reports, reports_sql.CLEAN_COUNT_REPORTS_SQL),
    "dense_day_series_grid": (reports.dense_day_series_grid, reports_sql.DENSE_DAY_SERIES_GRID_SQL),
    "previous_reading_lookup": (reports.previous_reading_lookup, reports_sql.PREVIOUS_READING_LOOKUP_SQL),
    "report_deltas_full": (reports.report_deltas_full, reports_sql.REPORT_DELTAS_FULL_SQL),
    "feed_daily_totals": (reports.feed_daily_totals, reports_sql.FEED_DAILY_TOTALS_SQL),
    "weekly_series_deltas": (reports.weekly_series_deltas, reports_sql.WEEKLY_SERIES_DELTAS_SQL),
    "rolling_7day_average": (reports.rolling_7day_average, reports_sql.ROLLING_7DAY_AVERAGE_SQL),
    "top_series_by_growth": (reports.top_series_by_growth, reports_sql.TOP_SERIES_BY_GROWTH_SQL),
    "series_drop_events": (reports.series_drop_events, reports_sql.SERIES_DROP_EVENTS_SQL),
    "reporting_gaps": (reports.reporting_gaps, reports_sql.REPORTING_GAPS_SQL),
    "series_trend_fit": (reports.series_trend_fit, reports_sql.SERIES_TREND_FIT_SQL),
    "revision_audit": (reports.revision_audit, reports_sql.REVISION_AUDIT_SQL),
    "late_report_lag_stats": (reports.late_report_lag_stats, reports_sql.LATE_REPORT_LAG_STATS_SQL),
    "approx_distinct_series_per_day": (
        reports.approx_distinct_series_per_day, reports_sql.APPROX_DISTINCT_SERIES_PER_DAY_SQL),
    "approx_heavy_series": (reports.approx_heavy_series, reports_sql.APPROX_HEAVY_SERIES_SQL),
    "feed_high_water_marks": (targets.feed_high_water_marks, reports_sql.FEED_HIGH_WATER_MARKS_SQL),
    "new_days_since_mark": (reports.new_days_since_mark, reports_sql.NEW_DAYS_SINCE_MARK_SQL),
    "batch_series_discovery": (reports.batch_series_discovery, reports_sql.BATCH_SERIES_DISCOVERY_SQL),
    "reports_incremental_load": (reports.reports_incremental_load, reports_sql.REPORTS_INCREMENTAL_LOAD_SQL),
    "unmapped_codes": (reports.unmapped_codes, reports_sql.UNMAPPED_CODES_SQL),
    "doc_store_latest_date": (targets.doc_store_latest_date, targets_sql.DOC_STORE_LATEST_DATE_SQL),
    "warehouse_latest_date": (targets.warehouse_latest_date, targets_sql.WAREHOUSE_LATEST_DATE_SQL),
    "doc_store_flatten": (targets.doc_store_flatten, targets_sql.DOC_STORE_FLATTEN_SQL),
    "doc_store_duplicates": (targets.doc_store_duplicates, targets_sql.DOC_STORE_DUPLICATES_SQL),
    "warehouse_duplicate_batches": (targets.warehouse_duplicate_batches, targets_sql.WAREHOUSE_DUPLICATE_BATCHES_SQL),
    "column_mapping_resolution": (targets.column_mapping_resolution, targets_sql.COLUMN_MAPPING_RESOLUTION_SQL),
    "case_conflicting_codes": (targets.case_conflicting_codes, targets_sql.CASE_CONFLICTING_CODES_SQL),
    "run_retry_summary": (targets.run_retry_summary, targets_sql.RUN_RETRY_SUMMARY_SQL),
    "warehouse_raw_code_columns": (targets.warehouse_raw_code_columns, targets_sql.WAREHOUSE_RAW_CODE_COLUMNS_SQL),
    "target_reconciliation": (targets.target_reconciliation, targets_sql.TARGET_RECONCILIATION_SQL),
    "stream_report_counts_watermarked": (
        streams.stream_report_counts_watermarked, targets_sql.STREAM_REPORT_COUNTS_WATERMARKED_SQL),
    "publish_latest_batch": (jobs.publish_latest_batch, targets_sql.PUBLISH_LATEST_BATCH_SQL),
    "export_deltas_csv": (jobs.export_deltas_csv, targets_sql.EXPORT_DELTAS_CSV_SQL),
    "gap_corrected_daily_cases": (repairs.gap_corrected_daily_cases, repairs_sql.GAP_CORRECTED_DAILY_CASES_SQL),
    "report_intake_ledger": (jobs.report_intake_ledger, repairs_sql.REPORT_INTAKE_LEDGER_SQL),
    "undo_latest_load": (repairs.undo_latest_load, repairs_sql.UNDO_LATEST_LOAD_SQL),
    "warehouse_target_repair": (repairs.warehouse_target_repair, repairs_sql.WAREHOUSE_TARGET_REPAIR_SQL),
    "read_legacy_wide_typed": (legacy.read_legacy_wide_typed, legacy_sql.READ_LEGACY_WIDE_TYPED_SQL),
    "legacy_wide_csv_deltas": (legacy.legacy_wide_csv_deltas, legacy_sql.LEGACY_WIDE_CSV_DELTAS_SQL),
    "bulk_append_by_position": (legacy.bulk_append_by_position, legacy_sql.BULK_APPEND_BY_POSITION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small, name):
    fn, sql = CASES[name]
    ok, msg = diff(fn(spark, small), duck(small), sql)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    ok, msg = diff(fn(spark, odd), duck(odd), sql)
    assert ok, msg
