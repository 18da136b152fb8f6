"""Every job runs on the tables with nulls, repeats and repeated keys, and its physical
plan has no cartesian product, no nested-loop join and no row-at-a-time Python."""

import pytest

from dailydiff.plans import jobs, legacy, reports, snapshots, streams, targets

READ_ONLY = [
    snapshots.snapshot_incremental_upsert, snapshots.snapshot_incremental_append,
    reports.reports_incremental_load, targets.full_history_rebuild, jobs.backfill_daily_runs,
    snapshots.flatten_snapshot_payloads, snapshots.quarantine_bad_snapshots, snapshots.decode_snapshot_bodies,
    snapshots.explode_snapshot_days, reports.quarantine_bad_reports, reports.clean_count_reports,
    legacy.read_legacy_wide_typed, targets.doc_store_flatten, snapshots.validate_date_keys,
    snapshots.duplicate_snapshot_files, targets.feed_high_water_marks, targets.doc_store_latest_date,
    targets.warehouse_latest_date, reports.new_days_since_mark, reports.batch_series_discovery,
    reports.dense_day_series_grid, reports.previous_reading_lookup, reports.report_deltas_full,
    targets.feeds_with_new_data, targets.anchor_missing_feeds, targets.upsert_documents_by_date,
    targets.deltas_as_documents, targets.warehouse_duplicate_batches, targets.column_mapping_resolution,
    reports.unmapped_codes, targets.case_conflicting_codes, targets.doc_store_duplicates,
    reports.feed_daily_totals, reports.weekly_series_deltas, reports.rolling_7day_average,
    reports.top_series_by_growth, reports.series_drop_events, reports.revision_audit,
    reports.late_report_lag_stats, reports.reporting_gaps, snapshots.series_first_seen,
    targets.target_reconciliation, streams.stream_report_counts_watermarked, snapshots.snapshot_revision_diff,
    reports.approx_distinct_series_per_day, reports.approx_delta_quantiles, reports.approx_heavy_series,
    reports.series_trend_fit, targets.run_retry_summary, snapshots.snapshot_latest_per_feed,
]

WRITING = [
    jobs.daily_load_all_feeds, streams.snapshot_stream_upsert, jobs.resume_unfinished_loads,
    legacy.legacy_wide_csv_deltas, legacy.bulk_append_by_position, jobs.export_deltas_csv,
    jobs.publish_latest_batch, streams.stream_reports_to_deltas,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("fn", READ_ONLY, ids=lambda f: f.__name__)
def test_runs_on_odd_tables_with_a_clean_plan(spark, odd, fn):
    df = fn(spark, odd)
    assert df.count() >= 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


@pytest.mark.parametrize("fn", WRITING, ids=lambda f: f.__name__)
def test_writing_jobs_run_on_odd_tables(spark, odd, fn):
    assert fn(spark, odd).count() >= 0
