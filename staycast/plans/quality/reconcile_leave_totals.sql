-- Employee-years on which the panel and the summed timesheets disagree.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), latest AS (
  SELECT * FROM timesheets WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, month_start ORDER BY sheet_id DESC) = 1
), sheets AS (
  SELECT * FROM latest WHERE leave_days >= 0 AND scheduled_days >= 0
), totals AS (
  SELECT employee_id, year(month_start) AS yr, sum(leave_days)::BIGINT AS sheet_leave,
         sum(scheduled_days)::BIGINT AS sheet_scheduled
  FROM sheets GROUP BY ALL
)
SELECT employee_id, yr,
       CASE WHEN sheet_leave IS NULL THEN 'no_sheets' WHEN seq IS NULL THEN 'no_panel_row'
            ELSE 'differs' END AS status,
       leave_days AS panel_leave, scheduled_days AS panel_scheduled, sheet_leave, sheet_scheduled
FROM panel FULL JOIN totals USING (employee_id, yr)
WHERE yr IN (SELECT yr FROM totals)
  AND (leave_days = sheet_leave AND scheduled_days = sheet_scheduled) IS NOT TRUE
