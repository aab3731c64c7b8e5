-- Each numeric factor's means by outcome, and its correlation with resigning.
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
), features AS (
  SELECT unnest(range(9)) AS position,
         unnest(['perf_score', 'perf_change_1', 'leave_rate', 'leave_rate_change', 'tenure_years',
                 'monthly_pay', 'overtime_hours', 'training_hours', 'commute_km']) AS feature
), stacked AS (
  SELECT resigned, unnest(range(9)) AS position,
         unnest([perf_score, perf_change_1, leave_rate, leave_rate_change, tenure_years,
                 monthly_pay, overtime_hours, training_hours, commute_km]) AS value
  FROM history WHERE resigned IN (0, 1)
)
SELECT feature, count(value) AS n, avg(value) FILTER (resigned = 1) AS mean_leavers,
       avg(value) FILTER (resigned = 0) AS mean_stayers,
       if(count(DISTINCT value) > 1 AND count(DISTINCT resigned) > 1, corr(value, resigned), NULL)
         AS correlation
FROM features LEFT JOIN (FROM stacked WHERE isfinite(value)) USING (position)
GROUP BY feature
