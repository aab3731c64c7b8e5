-- The resignation rate in each exact decile of each numeric factor.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), stacked AS (
  SELECT resigned,
         unnest(['perf_score', 'tenure_years', 'monthly_pay', 'overtime_hours', 'training_hours',
                 'commute_km']) AS feature,
         unnest([perf_score, tenure_years, monthly_pay, overtime_hours, training_hours,
                 commute_km]) AS value
  FROM panel WHERE resigned IN (0, 1)
), placed AS (
  SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                // count(*) OVER (PARTITION BY feature) AS decile
  FROM stacked WHERE isfinite(value)
)
SELECT feature, decile::INT AS decile, min(value) AS low_value, max(value) AS high_value,
       count(*) AS n, sum(resigned)::BIGINT AS leavers, avg(resigned) AS attrition_rate
FROM placed GROUP BY ALL
