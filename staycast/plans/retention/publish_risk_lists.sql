-- The rows that the published lists must give back unchanged.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND yr = (SELECT max(yr) FROM outside_scores)
)
SELECT scorer, employee_id, yr, site_code, site_name, department, score,
       (score >= 0.5)::INT AS prediction
FROM scores LEFT JOIN sites USING (site_code)
