-- Cumulative shares of staff and of leavers from the top score band down.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), bands AS (
  SELECT scorer, yr, floor(score * 10)::INT AS band, count(*) AS n, sum(resigned)::BIGINT AS leavers
  FROM scores GROUP BY ALL
)
SELECT *, sum(n) OVER downwards / sum(n) OVER whole AS contacted_share,
       coalesce(sum(leavers) OVER downwards / nullif(sum(leavers) OVER whole, 0), 0)
         AS reached_share,
       reached_share / contacted_share AS lift
FROM bands
WINDOW whole AS (PARTITION BY scorer, yr), downwards AS (PARTITION BY scorer, yr ORDER BY band DESC)
