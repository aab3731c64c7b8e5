-- Isotonic regression by its max-min formula over all runs of training buckets.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1
), buckets AS (
  SELECT scorer, floor(score * 1000) AS bucket, count(*) AS n, sum(resigned) AS leavers
  FROM scores WHERE yr <= 2023 AND resigned IN (0, 1) GROUP BY ALL
), runs AS (
  SELECT scorer, low.bucket AS low, high.bucket,
         sum(high.leavers) OVER growing / sum(high.n) OVER growing AS rate
  FROM buckets low JOIN buckets high USING (scorer) WHERE low.bucket <= high.bucket
  WINDOW growing AS (PARTITION BY scorer, low.bucket ORDER BY high.bucket)
), fitted AS (
  SELECT scorer, bucket, max(lowest_rate) AS chance
  FROM (SELECT *, min(rate) OVER (PARTITION BY scorer, low ORDER BY bucket DESC) AS lowest_rate
        FROM runs)
  GROUP BY ALL
)
SELECT scorer, employee_id, yr, score,
       coalesce(max(chance) FILTER (bucket <= floor(score * 1000)), min(chance)) AS chance
FROM scores LEFT JOIN fitted USING (scorer) WHERE yr > 2023 GROUP BY ALL
