-- The riskiest current staff whose summed pay stays within 5% of everyone's.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND yr = (SELECT max(yr) FROM outside_scores)
), panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT scorer, employee_id, row_number() OVER queue AS offer_rank, score, monthly_pay,
       (sum(monthly_pay) OVER queue)::BIGINT AS running_cost
FROM scores JOIN panel USING (employee_id, yr)
WHERE monthly_pay > 0
WINDOW queue AS (PARTITION BY scorer ORDER BY score DESC, employee_id)
QUALIFY 20 * running_cost <= sum(monthly_pay) OVER (PARTITION BY scorer)
