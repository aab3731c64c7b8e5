-- The panel after the change feed, with the origin of each row.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), winners AS (
  SELECT * FROM panel_changes
  WHERE employee_id IS NOT NULL AND yr IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (
    PARTITION BY employee_id, yr ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT employee_id, yr, site_code, department, perf_score, leave_days, scheduled_days, resigned,
       'kept' AS origin
FROM panel ANTI JOIN winners USING (employee_id, yr)
UNION ALL
SELECT employee_id, yr, site_code, department, perf_score, leave_days, scheduled_days, resigned,
       if(EXISTS (FROM panel p WHERE p.employee_id = w.employee_id AND p.yr = w.yr),
          'updated', 'inserted')
FROM winners w WHERE op = 'upsert'
