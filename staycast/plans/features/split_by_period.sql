-- The period that each panel row belongs to.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT employee_id, yr, resigned,
       CASE WHEN yr <= 2022 THEN 'train' WHEN yr = 2023 THEN 'valid' ELSE 'test' END AS split
FROM panel
