-- The cutoff with the highest F1.5 per scorer and year.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), cutoffs AS (
  SELECT DISTINCT scorer, yr, floor(score * 1000)::INT AS cutoff FROM scores
), counts AS (
  SELECT scorer, yr, cutoff,
         count(*) FILTER (floor(score * 1000) >= cutoff AND resigned = 1) AS tp,
         count(*) FILTER (floor(score * 1000) >= cutoff AND resigned = 0) AS fp,
         count(*) FILTER (floor(score * 1000) < cutoff AND resigned = 1) AS fn,
         count(*) FILTER (floor(score * 1000) < cutoff AND resigned = 0) AS tn
  FROM cutoffs JOIN scores USING (scorer, yr) GROUP BY ALL
), sweep AS (
  SELECT *,
         coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
         coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
         coalesce(13 * tp / nullif(13 * tp + 9 * fn + 4 * fp, 0), 0) AS fbeta
  FROM counts
)
SELECT * FROM sweep
QUALIFY row_number() OVER (PARTITION BY scorer, yr ORDER BY fbeta DESC, cutoff DESC) = 1
