"""Reference SQL for the repairs and report views, over the input tables."""

from dailydiff.plans.reports_sql import CLEAN_COUNT_REPORTS_SQL, FEED_HIGH_WATER_MARKS_SQL, QUARANTINE_BAD_REPORTS_SQL
from dailydiff.plans.targets_sql import COLUMN_MAPPING_RESOLUTION_SQL

GAP_CORRECTED_DAILY_CASES_SQL = f"""
with clean as ({CLEAN_COUNT_REPORTS_SQL}),
steps as (
  select feed_id, series_code, day, total,
    lag(day) over w as before_day, lag(total) over w as before_total
  from clean join feeds using (feed_id)
  where format = 'rows' and total is not null and day >= coalesce(start_date, date '2020-01-01')
  window w as (partition by feed_id, series_code order by day))
select feed_id, series_code, cast(d.day as date) as day,
  greatest(total - before_total, 0)::double / (steps.day - before_day) as new_cases, steps.day - before_day > 1 as estimated
from steps, lateral (select unnest(generate_series(before_day + 1, steps.day, interval 1 day)) as day) d
where before_day is not null
"""

REPORT_INTAKE_LEDGER_SQL = f"""
with bad as ({QUARANTINE_BAD_REPORTS_SQL}),
each as (select report_id, any_value(feed_id) as feed_id, any_value(trim(series_code, ' ')) as code, any_value(report_date) as report_date,
    any_value(cast(try_cast(nullif(trim(total, ' '), '') as double) as bigint)) as total, any_value(reported_at) as reported_at, count(*) as n
  from count_reports group by report_id),
judged as (select *, report_id in (select report_id from bad) as rejected from each),
placed as (select *, row_number() over w as turn, lag(total) over w as before
  from judged where not rejected window w as (partition by feed_id, code, report_date order by reported_at, report_id))
select j.feed_id, cast(j.reported_at as date) as receipt_day, sum(j.n)::bigint as received, sum(j.n - 1)::bigint as redelivered,
  count(*) filter (j.rejected) as rejected, count(*) filter (p.turn = 1) as first_readings,
  count(*) filter (p.turn > 1 and p.total is distinct from p.before) as revisions,
  count(*) filter (p.turn > 1 and p.total is not distinct from p.before) as confirmations,
  min(try_cast(p.report_date as date)) filter (p.turn = 1 or p.total is distinct from p.before) as oldest_day
from judged j left join placed p using (report_id) group by all
"""

UNDO_LATEST_LOAD_SQL = """
with runs as (
  select feed_id, arg_max(struct_pack(run_id, start_mark), struct_pack(started_at, run_id)) as run
  from load_runs where status = 'succeeded' group by feed_id),
entries as (
  select feed_id, cast(date_for as date) as day from doc_store join feeds using (feed_id) where target_kind = 'documents' and date_for is not null
  union all
  select feed_id, date_for from warehouse_rows join feeds using (feed_id) where target_kind <> 'documents' and date_for is not null),
judged as (select e.*, run.start_mark is null or day > run.start_mark as gone from entries e join runs using (feed_id))
select r.feed_id, any_value(run.run_id) as run_id, min(day) filter (gone) as first_day, max(day) filter (gone) as last_day,
  count(distinct day) filter (gone) as days_removed, count(*) filter (gone) as entries_removed,
  coalesce(max(day) filter (not gone), any_value(f.start_date), date '2020-01-01') as next_mark
from runs r join feeds f using (feed_id) left join judged using (feed_id) group by r.feed_id
"""

WAREHOUSE_TARGET_REPAIR_SQL = f"""
with now as ({COLUMN_MAPPING_RESOLUTION_SQL}),
former as (
  select feed_id, trim(column_name, ' ') as name, min(code) as code from series_map s
  where column_name is not null and exists (select 1 from series_map n where n.feed_id = s.feed_id and n.code = s.code
    and (n.added_on, n.series_id) > (s.added_on, s.series_id))
  group by all having count(distinct code) = 1),
dated as (
  select w.feed_id, w.copy_batch, w.delta, trim(w.column_name, ' ') as name, coalesce(w.date_for, b.day) as date_for
  from warehouse_rows w join (select feed_id, copy_batch, case when count(distinct date_for) = 1 then min(date_for) end as day
    from warehouse_rows group by all) b using (feed_id, copy_batch)),
named as (
  select feed_id, copy_batch, date_for, delta, case
    when exists (select 1 from now where now.feed_id = d.feed_id and now.column_name = d.name) then name
    else coalesce((select column_name from now where now.feed_id = d.feed_id and now.code = d.name),
      (select now.column_name from former join now using (feed_id, code) where former.feed_id = d.feed_id and former.name = d.name), name) end as column_name
  from dated d),
found as (select feed_id, copy_batch, date_for, column_name, delta, count(*) as found from named group by all),
copies as (select feed_id, copy_batch, arg_max(found, (n, -found)) as copies
  from (select feed_id, copy_batch, found, count(*) as n from found group by all) group by all)
select found.*, cast(ceil(found / copies) as bigint) as kept from found join copies using (feed_id, copy_batch)
"""
