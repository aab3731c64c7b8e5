-- Departments at sites, ranked by their flagged current staff.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND yr = (SELECT max(yr) FROM outside_scores)
)
SELECT scorer, site_code, department, count(*) AS headcount,
       count(*) FILTER (score >= 0.5) AS flagged, flagged / headcount AS flagged_share,
       avg(score) AS mean_score,
       dense_rank() OVER (PARTITION BY scorer ORDER BY flagged DESC)::INT AS priority_rank
FROM scores GROUP BY scorer, site_code, department
