-- ROC AUC and average precision, by comparing every leaver with every row.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), per_leaver AS (
  SELECT scorer, yr, leaver.employee_id,
         avg((sign(leaver.score - other.score) + 1) / 2) FILTER (other.resigned = 0) AS wins,
         avg(other.resigned) FILTER (other.score >= leaver.score) AS purity
  FROM scores leaver JOIN scores other USING (scorer, yr)
  WHERE leaver.resigned = 1 GROUP BY ALL
)
SELECT scorer, yr, count(*) AS n, sum(resigned)::BIGINT AS leavers, avg(wins) AS roc_auc,
       avg(purity) AS average_precision
FROM scores LEFT JOIN per_leaver USING (scorer, yr, employee_id) GROUP BY ALL
