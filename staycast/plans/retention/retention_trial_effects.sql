-- Each drawn measure's resignation rate against the control group's, with a 95% interval.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), draws AS (
  SELECT * FROM retention_trial
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY draw_id DESC) = 1
), arms AS (
  SELECT arm, count(*) AS n, sum(resigned)::BIGINT AS leavers, avg(resigned) AS rate,
         (leavers + 1) / (n + 2) AS padded, padded * (1 - padded) / (n + 2) AS spread
  FROM draws JOIN panel USING (employee_id, yr)
  WHERE resigned IN (0, 1) GROUP BY arm
)
SELECT a.arm, a.n, a.leavers, a.rate AS attrition_rate, c.n AS control_n, c.rate AS control_rate,
       a.rate - c.rate AS effect,
       a.padded - c.padded - 1.96 * sqrt(a.spread + c.spread) AS effect_low,
       a.padded - c.padded + 1.96 * sqrt(a.spread + c.spread) AS effect_high
FROM arms a LEFT JOIN arms c ON c.arm = 'none'
WHERE a.arm IN ('stay_talk', 'pay_review', 'mentoring', 'flexible_hours', 'bonus')
