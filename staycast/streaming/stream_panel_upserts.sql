-- The table that the whole change feed leaves behind.
WITH winners AS (
  SELECT * FROM panel_changes
  WHERE employee_id IS NOT NULL AND yr IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (
    PARTITION BY employee_id, yr ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT employee_id, yr, change_id, site_code, department, perf_score, leave_days, scheduled_days,
       resigned
FROM winners WHERE op = 'upsert'
