-- Resignation rates by first measure of the following year, beside the untreated rate.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), measured AS (
  SELECT scorer, score >= 0.5 AS flagged, action_id IS NOT NULL AS treated, action_type,
         action_cost, resigned
  FROM scores s
  LEFT JOIN retention_actions a ON a.employee_id = s.employee_id AND year(acted_at) = yr + 1
  QUALIFY row_number() OVER (
    PARTITION BY scorer, s.employee_id, yr ORDER BY acted_at, action_id) = 1
), outcomes AS (
  SELECT scorer, flagged, treated, action_type, count(*) AS n, sum(resigned)::BIGINT AS leavers,
         avg(resigned) AS attrition_rate, coalesce(sum(action_cost), 0)::BIGINT AS total_cost
  FROM measured GROUP BY ALL
)
SELECT *,
       max(if(treated, NULL, attrition_rate)) OVER (PARTITION BY scorer, flagged) AS untreated_rate
FROM outcomes
