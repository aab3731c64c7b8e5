-- Sheets whose leave rate tops that of the three months before by more than 1/4.
WITH latest AS (
  SELECT * FROM timesheets WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, month_start ORDER BY sheet_id DESC) = 1
), sheets AS (
  SELECT * FROM latest WHERE leave_days >= 0 AND scheduled_days > 0
), compared AS (
  SELECT now.employee_id, now.month_start, now.department, now.leave_days::HUGEINT AS taken,
         now.scheduled_days::HUGEINT AS due, sum(past.leave_days) AS base_taken,
         sum(past.scheduled_days) AS base_due
  FROM sheets now
  JOIN sheets past ON past.employee_id = now.employee_id
    AND date_diff('month', past.month_start, now.month_start) BETWEEN 1 AND 3
  GROUP BY ALL HAVING count(*) = 3
)
SELECT employee_id, month_start, department, taken / due AS leave_rate,
       base_taken / base_due AS baseline_rate
FROM compared WHERE 4 * (taken * base_due - base_taken * due) > due * base_due
