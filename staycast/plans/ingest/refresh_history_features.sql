-- A full rebuild of the change features, cut down to the rows that a change reaches.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), winners AS (
  SELECT * FROM panel_changes
  WHERE employee_id IS NOT NULL AND yr IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (
    PARTITION BY employee_id, yr ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
  SELECT employee_id, yr, perf_score, leave_days, scheduled_days
  FROM panel ANTI JOIN winners USING (employee_id, yr)
  UNION ALL
  SELECT employee_id, yr, perf_score, leave_days, scheduled_days FROM winners WHERE op = 'upsert'
), levels AS (
  SELECT * REPLACE (if(isfinite(perf_score), perf_score, NULL) AS perf_score),
         leave_days / nullif(scheduled_days, 0) AS leave_rate
  FROM merged
), history AS (
  SELECT now.*,
         now.perf_score - one.perf_score AS perf_change_1,
         now.perf_score - two.perf_score AS perf_change_2,
         now.leave_rate - one.leave_rate AS leave_rate_change
  FROM levels now
  LEFT JOIN levels one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
  LEFT JOIN levels two ON two.employee_id = now.employee_id AND two.yr = now.yr - 2
)
SELECT employee_id, yr, perf_change_1, perf_change_2, leave_rate_change
FROM history h
WHERE EXISTS (FROM winners w WHERE w.employee_id = h.employee_id AND w.yr BETWEEN h.yr - 2 AND h.yr)
