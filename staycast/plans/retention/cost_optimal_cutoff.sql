-- Each scorer's most saving cutoff of 2023, at six months saved per leaver, tried on 2024.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), offers AS (
  SELECT scorer, yr, floor(score * 1000)::INT AS bucket,
         6 * monthly_pay * scores.resigned - monthly_pay AS saving
  FROM scores JOIN panel USING (employee_id, yr) WHERE monthly_pay > 0
)
SELECT scorer, cutoff,
       count(*) FILTER (yr = 2023) AS valid_offers,
       sum(if(yr = 2023, saving, 0))::BIGINT AS valid_saving,
       count(*) FILTER (yr = 2024) AS test_offers,
       sum(if(yr = 2024, saving, 0))::BIGINT AS test_saving
FROM (SELECT DISTINCT scorer, bucket AS cutoff FROM offers WHERE yr = 2023)
JOIN offers USING (scorer) WHERE bucket >= cutoff
GROUP BY scorer, cutoff
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY valid_saving DESC, cutoff DESC) = 1
