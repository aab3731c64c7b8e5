-- Headcount and leavers by year, site and department, with subtotals.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT yr,
       CASE WHEN grouping(site_code) = 1 THEN 'total' WHEN grouping(department) = 1 THEN 'site'
            ELSE 'department' END AS row_level,
       site_code, department, count(*) AS headcount, sum(resigned)::BIGINT AS leavers,
       avg(resigned) AS attrition_rate
FROM panel WHERE resigned IN (0, 1) GROUP BY yr, ROLLUP (site_code, department)
