-- The leave rate and its change since the year before.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), rates AS (
  SELECT employee_id, yr, leave_days / nullif(scheduled_days, 0) AS leave_rate FROM panel
)
SELECT now.*, now.leave_rate - one.leave_rate AS rate_change_1
FROM rates now LEFT JOIN rates one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
