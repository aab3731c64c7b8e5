-- Each employee's yearly leave rate against their departments' in the same months.
WITH latest AS (
  SELECT * FROM timesheets WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, month_start ORDER BY sheet_id DESC) = 1
), sheets AS (
  SELECT * FROM latest WHERE leave_days >= 0 AND scheduled_days > 0
), compared AS (
  SELECT *, sum(leave_days) OVER team / sum(scheduled_days) OVER team AS department_rate
  FROM sheets WINDOW team AS (PARTITION BY department, month_start)
)
SELECT employee_id, year(month_start) AS yr, sum(leave_days) / sum(scheduled_days) AS leave_rate,
       sum(department_rate * scheduled_days) / sum(scheduled_days) AS expected_rate,
       leave_rate / nullif(expected_rate, 0) AS leave_ratio
FROM compared GROUP BY 1, 2
