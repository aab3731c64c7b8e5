-- Mean score against observed rate per band, and over all bands.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), bands AS (
  SELECT scorer, yr, floor(score * 10)::INT AS band, count(*) AS n, avg(score) AS mean_score,
         avg(resigned) AS observed_rate, avg((score - resigned) ** 2) AS brier,
         abs(avg(score) - avg(resigned)) AS gap
  FROM scores GROUP BY ALL
)
SELECT * FROM bands
UNION ALL
SELECT scorer, yr, NULL, sum(n)::BIGINT, sum(n * mean_score) / sum(n),
       sum(n * observed_rate) / sum(n), sum(n * brier) / sum(n), sum(n * gap) / sum(n)
FROM bands GROUP BY scorer, yr
