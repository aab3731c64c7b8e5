-- The count, mean and slope of the ratings of the last three years.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT now.employee_id, now.yr, count(point.yr)::INT AS n_points,
       avg(point.perf_score) AS perf_mean,
       if(count(point.yr) > 1, regr_slope(point.perf_score, point.yr), NULL) AS perf_slope
FROM panel now
LEFT JOIN (FROM panel WHERE isfinite(perf_score)) point
  ON point.employee_id = now.employee_id AND point.yr BETWEEN now.yr - 2 AND now.yr
GROUP BY now.employee_id, now.yr
