-- Each two scorers on the employees whom both scored and labelled alike.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), pairs AS (
  SELECT one.scorer AS scorer_a, two.scorer AS scorer_b, yr, resigned = 1 AS leaver,
         one.score >= 0.5 AS a, two.score >= 0.5 AS b
  FROM scores one JOIN scores two USING (employee_id, yr, resigned) WHERE one.scorer < two.scorer
)
SELECT scorer_a, scorer_b, yr, count(*) AS n, avg((a = b)::INT) AS agreement,
       count(*) FILTER (leaver AND a AND b) AS caught_both,
       count(*) FILTER (leaver AND a AND NOT b) AS caught_only_a,
       count(*) FILTER (leaver AND b AND NOT a) AS caught_only_b,
       count(*) FILTER (leaver AND NOT a AND NOT b) AS missed_both,
       coalesce(13 * count_if(leaver AND a) / nullif(9 * count_if(leaver) + 4 * count_if(a), 0), 0)
         AS fbeta_a,
       coalesce(13 * count_if(leaver AND b) / nullif(9 * count_if(leaver) + 4 * count_if(b), 0), 0)
         AS fbeta_b
FROM pairs GROUP BY ALL
