-- Volume-weighted median of the corridor-oriented client rate per day and corridor.
WITH
-- include: kept_lines
, rated AS (
  SELECT processed_date, base_ccy, quote_ccy, weight,
         CASE WHEN is_inverse THEN 1 / client_fx_rate ELSE client_fx_rate END AS rate
  FROM weighted
  WHERE processed_date IS NOT NULL AND weight > 0 AND weight < 'inf'::DOUBLE
    AND client_fx_rate > 0 AND NOT isnan(client_fx_rate) AND client_fx_rate < 'inf'::DOUBLE
),
per_rate AS (
  SELECT processed_date, base_ccy, quote_ccy, rate, count(*) AS n, sum(weight) AS w
  FROM rated GROUP BY 1, 2, 3, 4
),
running AS (
  SELECT *, sum(w) OVER (PARTITION BY processed_date, base_ccy, quote_ccy ORDER BY rate
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_w,
            sum(w) OVER (PARTITION BY processed_date, base_ccy, quote_ccy) AS total_weight
  FROM per_rate
)
SELECT processed_date, base_ccy, quote_ccy, sum(n)::BIGINT AS line_count, any_value(total_weight) AS total_weight,
       min(rate) FILTER (WHERE cum_w >= total_weight / 2) AS weighted_median
FROM running GROUP BY 1, 2, 3
