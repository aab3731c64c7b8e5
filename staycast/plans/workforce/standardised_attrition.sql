-- Each department's leavers against those expected from its mix of jobs and tenures.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), rated AS (
  SELECT *, avg(resigned) OVER (PARTITION BY yr, job_family, tenure_years) AS rate
  FROM panel WHERE resigned IN (0, 1)
)
SELECT yr, department, count(*) AS headcount, sum(resigned)::BIGINT AS leavers,
       sum(rate) AS expected_leavers,
       sum(resigned) / nullif(sum(rate), 0) AS attrition_ratio,
       (sum(resigned) - sum(rate)) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM rated GROUP BY yr, department
