-- Days absent over days due.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT employee_id, yr, leave_days, scheduled_days,
       leave_days / nullif(scheduled_days, 0) AS leave_rate
FROM panel
