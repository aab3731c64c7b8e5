-- The change in rating over exactly one and two years.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), ratings AS (
  SELECT employee_id, yr, if(isfinite(perf_score), perf_score, NULL) AS rating FROM panel
)
SELECT now.employee_id, now.yr, now.rating - one.rating AS perf_change_1,
       now.rating - two.rating AS perf_change_2
FROM ratings now
LEFT JOIN ratings one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
LEFT JOIN ratings two ON two.employee_id = now.employee_id AND two.yr = now.yr - 2
