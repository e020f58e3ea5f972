-- Received against what the quoted rate promises, per day and directed pair.
WITH
-- include: kept_lines
, priced AS (
  SELECT processed_date, s_fx, r_fx, r_amount_r_fx, s_amount_s_fx * client_fx_rate AS expected
  FROM weighted
  WHERE processed_date IS NOT NULL
    AND s_amount_s_fx IS NOT NULL AND NOT isnan(s_amount_s_fx)
    AND r_amount_r_fx IS NOT NULL AND NOT isnan(r_amount_r_fx)
    AND client_fx_rate IS NOT NULL AND NOT isnan(client_fx_rate)
),
sums AS (
  SELECT processed_date, s_fx, r_fx, sum(expected) AS expected_received, sum(r_amount_r_fx) AS received,
         count(*) FILTER (WHERE expected > 0 AND r_amount_r_fx < 0.999 * expected) AS short_lines
  FROM priced GROUP BY 1, 2, 3
)
SELECT processed_date, s_fx, r_fx, expected_received, received,
       CASE WHEN expected_received <> 0 THEN 1 - received / expected_received END AS shortfall_ratio,
       short_lines
FROM sums
