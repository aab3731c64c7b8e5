-- The population stability index of each feature in each year after 2022.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), binned AS (
  SELECT yr,
         unnest(['site_code', 'department', 'job_family', 'perf_score', 'leave_rate']) AS feature,
         unnest([site_code, department, job_family,
                 if(isfinite(perf_score), floor(2 * perf_score) + 0, NULL)::VARCHAR,
                 (floor(100 * leave_days / nullif(scheduled_days, 0)) + 0)::VARCHAR]) AS bin
  FROM panel
), counts AS (
  SELECT later.yr, feature, bin, count(*) FILTER (binned.yr > 2022) AS in_year,
         count(*) FILTER (binned.yr <= 2022) AS in_baseline
  FROM (SELECT DISTINCT yr FROM panel WHERE yr > 2022) later
  JOIN binned ON binned.yr = later.yr OR binned.yr <= 2022
  GROUP BY ALL
), shares AS (
  SELECT *, (in_year + 0.5) / sum(in_year + 0.5) OVER bins AS p,
         (in_baseline + 0.5) / sum(in_baseline + 0.5) OVER bins AS q
  FROM counts WINDOW bins AS (PARTITION BY yr, feature)
)
SELECT yr, feature, count(*) AS n_bins, sum((p - q) * ln(p / q)) AS psi,
       sum(if(in_baseline = 0, in_year, 0))::BIGINT AS unseen_rows
FROM shares GROUP BY ALL HAVING sum(in_baseline) > 0
