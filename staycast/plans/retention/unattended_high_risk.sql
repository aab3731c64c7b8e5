-- Flagged current employees without a later measure or a notice.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND yr = (SELECT max(yr) FROM outside_scores)
), flagged AS (
  SELECT employee_id, yr, count(*)::INT AS flags, max(score) AS top_score,
         min(scored_at)::DATE AS first_flagged
  FROM scores WHERE score >= 0.5 GROUP BY ALL
)
SELECT employee_id, flags, top_score, first_flagged
FROM flagged f
WHERE NOT EXISTS (
    FROM retention_actions a WHERE a.employee_id = f.employee_id AND acted_at >= first_flagged)
  AND NOT EXISTS (
    FROM exit_notices n WHERE n.employee_id = f.employee_id AND year(exit_date) > f.yr)
