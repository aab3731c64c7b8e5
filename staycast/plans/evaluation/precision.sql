-- The share of leavers among the flagged per scorer and year.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
)
SELECT scorer, yr, coalesce(avg(resigned) FILTER (score >= 0.5), 0) AS precision_score
FROM scores GROUP BY ALL
