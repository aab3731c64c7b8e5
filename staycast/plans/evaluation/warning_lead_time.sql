-- Each scorer's last score before each resignation's first notice.
WITH resignations AS (
  SELECT employee_id, year(exit_date)::INT AS exit_year, min(noticed_at) AS noticed_at
  FROM exit_notices
  WHERE exit_type = 'resignation' AND employee_id IS NOT NULL AND exit_date IS NOT NULL
  GROUP BY ALL
)
SELECT r.employee_id, exit_year, scorer, score, coalesce(score >= 0.5, false) AS warned,
       (noticed_at::DATE - scored_at::DATE)::INT AS lead_days
FROM resignations r
LEFT JOIN (FROM outside_scores WHERE score BETWEEN 0 AND 1) s
  ON s.employee_id = r.employee_id AND scored_at < noticed_at
QUALIFY row_number() OVER (
  PARTITION BY r.employee_id, exit_year, scorer ORDER BY scored_at DESC, score_id DESC) = 1
