-- Resignations among each department's top-rated staff and among its other rated staff.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT yr, department,
       count(*) FILTER (perf_score >= 4) AS top_staff,
       count(*) FILTER (perf_score >= 4 AND resigned = 1) AS top_leavers,
       avg(resigned) FILTER (perf_score >= 4) AS top_rate,
       avg(resigned) FILTER (perf_score < 4) AS other_rate,
       coalesce(sum(monthly_pay) FILTER (perf_score >= 4 AND resigned = 1), 0)::BIGINT
         AS monthly_pay_lost
FROM panel WHERE resigned IN (0, 1) AND isfinite(perf_score) GROUP BY yr, department
