-- Quarterly leave rates with their change over one and four quarters.
WITH latest AS (
  SELECT * FROM timesheets WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, month_start ORDER BY sheet_id DESC) = 1
), sheets AS (
  SELECT * FROM latest WHERE leave_days >= 0 AND scheduled_days >= 0
), quarters AS (
  SELECT employee_id, date_trunc('quarter', month_start)::DATE AS quarter_start,
         sum(leave_days)::BIGINT AS leave_days, sum(scheduled_days)::BIGINT AS scheduled_days,
         sum(leave_days) / nullif(sum(scheduled_days), 0) AS leave_rate
  FROM sheets GROUP BY ALL
)
SELECT now.*, now.leave_rate - one.leave_rate AS rate_change_1,
       now.leave_rate - four.leave_rate AS rate_change_4
FROM quarters now
LEFT JOIN quarters one
  ON one.employee_id = now.employee_id AND one.quarter_start = now.quarter_start - INTERVAL 3 MONTH
LEFT JOIN quarters four
  ON four.employee_id = now.employee_id AND four.quarter_start = now.quarter_start - INTERVAL 1 YEAR
