-- 500 sampling points at equal distances along all successful payments, laid end to end by amount.
WITH population AS (
  SELECT txn_id, CAST(round(max(s_amount_usd) * 100) AS HUGEINT) AS cents
  FROM payments
  WHERE status = 'Success' AND s_amount_usd >= 0.01 AND isfinite(s_amount_usd)
  GROUP BY txn_id
),
laid_out AS (
  SELECT txn_id, cents, sum(cents) OVER (ORDER BY txn_id) AS upto, sum(cents) OVER () AS all_cents FROM population
),
-- Point j is cent floor((j - 1/2) * all_cents / 500) + 1.
points AS (
  SELECT (CAST(2 * j - 1 AS HUGEINT) * (SELECT CAST(sum(cents) AS HUGEINT) FROM population)) // 1000 + 1 AS cent FROM range(1, 501) r(j)
)
SELECT txn_id, CAST(cents AS BIGINT) AS amount_cents, count(*) AS hits,
       least(1.0, 500.0::DOUBLE * cents::DOUBLE / all_cents::DOUBLE) AS inclusion_probability
FROM points JOIN laid_out ON cent > upto - cents AND cent <= upto
GROUP BY txn_id, cents, all_cents
