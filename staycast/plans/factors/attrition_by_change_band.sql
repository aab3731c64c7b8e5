-- The resignation rate by bands of change in rating and in leave, with subtotals.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), levels AS (
  SELECT * REPLACE (if(isfinite(perf_score), perf_score, NULL) AS perf_score),
         leave_days / nullif(scheduled_days, 0) AS leave_rate
  FROM panel
), history AS (
  SELECT now.*,
         now.perf_score - one.perf_score AS perf_change_1,
         now.perf_score - two.perf_score AS perf_change_2,
         now.leave_rate - one.leave_rate AS leave_rate_change
  FROM levels now
  LEFT JOIN levels one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
  LEFT JOIN levels two ON two.employee_id = now.employee_id AND two.yr = now.yr - 2
), banded AS (
  SELECT resigned,
         CASE WHEN perf_change_1 IS NULL THEN 'unknown' WHEN perf_change_1 < -0.45 THEN 'fell'
              WHEN perf_change_1 > 0.45 THEN 'rose' ELSE 'steady' END AS by_perf,
         CASE WHEN leave_rate_change IS NULL THEN 'unknown'
              WHEN leave_rate_change < -0.03 THEN 'fell'
              WHEN leave_rate_change > 0.03 THEN 'rose' ELSE 'steady' END AS by_leave
  FROM history WHERE resigned IN (0, 1)
)
SELECT coalesce(by_perf, 'all') AS perf_band, coalesce(by_leave, 'all') AS leave_band,
       count(*) AS n, sum(resigned)::BIGINT AS leavers, avg(resigned) AS attrition_rate
FROM banded GROUP BY CUBE (by_perf, by_leave) HAVING count(*) > 0
