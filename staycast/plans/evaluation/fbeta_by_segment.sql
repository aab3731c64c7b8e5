-- Confusion counts and measures overall, by site and by department.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), segments AS (
  SELECT *, unnest(['all', 'site_code', 'department']) AS dimension,
         unnest([NULL, site_code, department]) AS segment
  FROM scores
)
SELECT scorer, yr, dimension, segment,
       count(*) FILTER (score >= 0.5 AND resigned = 1) AS tp,
       count(*) FILTER (score >= 0.5 AND resigned = 0) AS fp,
       count(*) FILTER (score < 0.5 AND resigned = 1) AS fn,
       count(*) FILTER (score < 0.5 AND resigned = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(13 * tp / nullif(13 * tp + 9 * fn + 4 * fp, 0), 0) AS fbeta
FROM segments GROUP BY scorer, yr, dimension, segment
