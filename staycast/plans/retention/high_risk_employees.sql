-- Each scorer's first 100 overall and first 10 at each site.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND yr = (SELECT max(yr) FROM outside_scores)
)
SELECT scorer, 'overall' AS list_name, employee_id,
       row_number() OVER (PARTITION BY scorer ORDER BY score DESC, employee_id)::INT AS risk_rank,
       site_code, department, score
FROM scores QUALIFY risk_rank <= 100
UNION ALL
SELECT scorer, 'site', employee_id,
       row_number() OVER (PARTITION BY scorer, site_code ORDER BY score DESC, employee_id)::INT
         AS risk_rank,
       site_code, department, score
FROM scores QUALIFY risk_rank <= 10
