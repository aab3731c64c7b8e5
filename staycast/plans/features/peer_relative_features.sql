-- Performance percentile in the department, and pay against the median of the grade there.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), rated AS (
  SELECT *, if(isfinite(perf_score), perf_score, NULL) AS rating FROM panel
)
SELECT employee_id, yr,
       if(rating IS NULL, NULL,
          (rank() OVER (PARTITION BY yr, department ORDER BY rating NULLS LAST) - 1
           + count(*) OVER (PARTITION BY yr, department, rating) / 2)
          / count(rating) OVER (PARTITION BY yr, department)) AS perf_percentile,
       median(monthly_pay::DOUBLE) OVER (PARTITION BY yr, department, job_grade) AS peer_median_pay,
       monthly_pay / nullif(peer_median_pay, 0) AS pay_ratio
FROM rated
