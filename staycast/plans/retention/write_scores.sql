-- The valid scores that the export must give back unchanged.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1
)
SELECT scorer, employee_id, yr, site_code, department, score FROM scores
