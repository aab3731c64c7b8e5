-- A life table over tenure for each job family.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), hazards AS (
  SELECT job_family, tenure_years, count(*) AS at_risk, sum(resigned)::BIGINT AS leavers,
         avg(resigned) AS hazard
  FROM panel WHERE resigned IN (0, 1) AND tenure_years >= 0 GROUP BY ALL
)
SELECT *, product(1 - hazard) OVER (PARTITION BY job_family ORDER BY tenure_years) AS survival
FROM hazards
