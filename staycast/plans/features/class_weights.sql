-- Training rows with weights that balance the classes.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT employee_id, yr, resigned,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY resigned)) AS weight
FROM panel WHERE resigned IN (0, 1) AND yr <= 2022
