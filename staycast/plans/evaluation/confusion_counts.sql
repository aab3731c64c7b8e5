-- Confusion counts per scorer and year.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
)
SELECT scorer, yr,
       count(*) FILTER (score >= 0.5 AND resigned = 1) AS tp,
       count(*) FILTER (score >= 0.5 AND resigned = 0) AS fp,
       count(*) FILTER (score < 0.5 AND resigned = 1) AS fn,
       count(*) FILTER (score < 0.5 AND resigned = 0) AS tn
FROM scores GROUP BY ALL
