-- The correlation of each two numeric attributes over the rows that have both.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), features AS (
  SELECT unnest(range(1, 9)) AS position,
         unnest(['commute_km', 'job_grade', 'leave_days', 'monthly_pay', 'overtime_hours',
                 'perf_score', 'tenure_years', 'training_hours']) AS name
), vectors AS (
  SELECT [commute_km, job_grade, leave_days, monthly_pay, overtime_hours, perf_score, tenure_years,
          training_hours] AS vector
  FROM panel
), pairs AS (
  SELECT a.name AS feature_a, b.name AS feature_b, vector[a.position] AS x, vector[b.position] AS y
  FROM features a JOIN features b ON a.position < b.position
  LEFT JOIN vectors ON isfinite(vector[a.position]) AND isfinite(vector[b.position])
)
SELECT feature_a, feature_b, count(x) AS n,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs GROUP BY feature_a, feature_b
