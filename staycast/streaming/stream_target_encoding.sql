-- The encodings of the current labelled rows of all years.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), stacked AS (
  SELECT resigned, unnest(['site_code', 'department']) AS feature,
         unnest([site_code, department]) AS category
  FROM panel WHERE resigned IN (0, 1)
)
SELECT feature, category, count(*) AS n, sum(resigned)::BIGINT AS leavers,
       (leavers + 10 * (SELECT avg(resigned) FROM stacked)) / (n + 10) AS encoded
FROM stacked GROUP BY feature, category
