-- The leavers of each year and job family, by whether and when they next appear in the panel.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), followed AS (
  SELECT gone.yr, gone.job_family, back.yr - gone.yr - 1 AS away,
         back.monthly_pay / nullif(gone.monthly_pay, 0) AS pay_ratio
  FROM (FROM panel WHERE resigned = 1) AS gone
  ASOF LEFT JOIN panel AS back ON gone.employee_id = back.employee_id AND gone.yr < back.yr
)
SELECT yr, job_family, count(*) AS leavers,
       count(*) FILTER (away = 0) AS never_left,
       count(*) FILTER (away > 0) AS returned,
       avg(away) FILTER (away > 0) AS mean_years_away,
       avg(pay_ratio) FILTER (away > 0) AS mean_pay_ratio
FROM followed GROUP BY yr, job_family
