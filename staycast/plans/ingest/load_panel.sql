-- The current row of each employee and year.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT employee_id, yr, site_code, department, perf_score, leave_days, scheduled_days, resigned
FROM panel
