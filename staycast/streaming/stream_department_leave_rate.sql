-- Each department's monthly leave rate, and its change since the month before.
WITH latest AS (
  SELECT * FROM timesheets WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, month_start ORDER BY sheet_id DESC) = 1
), sheets AS (
  SELECT * FROM latest WHERE leave_days >= 0 AND scheduled_days >= 0
), rates AS (
  SELECT department, month_start, count(*) AS staff, sum(leave_days)::BIGINT AS leave_days,
         sum(scheduled_days)::BIGINT AS scheduled_days,
         sum(leave_days) / nullif(sum(scheduled_days), 0) AS leave_rate
  FROM sheets GROUP BY ALL
)
SELECT now.*, now.leave_rate - one.leave_rate AS rate_change
FROM rates now
LEFT JOIN rates one ON one.department IS NOT DISTINCT FROM now.department
  AND one.month_start = now.month_start - INTERVAL 1 MONTH
