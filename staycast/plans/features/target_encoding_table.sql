-- The raw and smoothed rate of every site and department.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), stacked AS (
  SELECT yr, if(resigned IN (0, 1) AND yr <= 2022, resigned, NULL) AS outcome,
         unnest(['site_code', 'department']) AS feature, unnest([site_code, department]) AS category
  FROM panel
)
SELECT feature, category, count(outcome) AS n, count(*) FILTER (outcome = 1) AS leavers,
       avg(outcome) AS raw_rate,
       (leavers + 10 * (SELECT avg(outcome) FROM stacked)) / (n + 10) AS encoded,
       count(*) FILTER (yr > 2022) AS later_rows
FROM stacked GROUP BY feature, category
