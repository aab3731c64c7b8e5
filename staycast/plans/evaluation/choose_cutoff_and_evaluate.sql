-- Each scorer's best cutoff of 2023, measured on 2024.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), bucketed AS (
  SELECT scorer, yr, resigned, floor(score * 1000)::INT AS bucket FROM scores
), chosen AS (
  SELECT scorer, cutoff,
         13 * count(*) FILTER (bucket >= cutoff AND resigned = 1)
           / (9 * sum(resigned) + 4 * count(*) FILTER (bucket >= cutoff)) AS valid_fbeta
  FROM (SELECT DISTINCT scorer, yr, bucket AS cutoff FROM bucketed WHERE yr = 2023)
  JOIN bucketed USING (scorer, yr)
  GROUP BY scorer, cutoff
  QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY valid_fbeta DESC, cutoff DESC) = 1
)
SELECT scorer, cutoff, valid_fbeta,
       count(*) FILTER (bucket >= cutoff AND resigned = 1) AS tp,
       count(*) FILTER (bucket >= cutoff AND resigned = 0) AS fp,
       count(*) FILTER (bucket < cutoff AND resigned = 1) AS fn,
       count(*) FILTER (bucket < cutoff AND resigned = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(13 * tp / nullif(13 * tp + 9 * fn + 4 * fp, 0), 0) AS fbeta,
       coalesce(13 * (tp + fn) / nullif(13 * (tp + fn) + 4 * (fp + tn), 0), 0) AS flag_all_fbeta
FROM chosen LEFT JOIN (FROM bucketed WHERE yr = 2024) USING (scorer)
GROUP BY scorer, cutoff, valid_fbeta
