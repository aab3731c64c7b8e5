-- One run over everything: merge the changes, fill the labels and derive the change features.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), winners AS (
  SELECT * FROM panel_changes
  WHERE employee_id IS NOT NULL AND yr IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (
    PARTITION BY employee_id, yr ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
  SELECT * FROM panel ANTI JOIN winners USING (employee_id, yr)
  UNION ALL BY NAME
  SELECT * FROM winners WHERE op = 'upsert'
), levels AS (
  SELECT * REPLACE (if(isfinite(perf_score), perf_score, NULL) AS perf_score),
         leave_days / nullif(scheduled_days, 0) AS leave_rate,
         resigned IS NULL AND yr <= 2025 AS label_filled
  FROM merged
), exits AS (
  SELECT employee_id, year(exit_date) - 1 AS yr, exit_type FROM exit_notices
  QUALIFY row_number() OVER (
    PARTITION BY employee_id, year(exit_date) ORDER BY noticed_at DESC, notice_id DESC) = 1
)
SELECT now.employee_id, now.yr, now.site_code, now.department,
       now.perf_score - one.perf_score AS perf_change_1,
       now.perf_score - two.perf_score AS perf_change_2,
       now.leave_rate - one.leave_rate AS leave_rate_change,
       if(now.label_filled, if(exit_type = 'resignation', 1, 0), now.resigned) AS resigned,
       now.label_filled
FROM levels now
LEFT JOIN levels one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
LEFT JOIN levels two ON two.employee_id = now.employee_id AND two.yr = now.yr - 2
LEFT JOIN exits ON exits.employee_id = now.employee_id AND exits.yr = now.yr
