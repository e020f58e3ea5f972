-- Standard deviation of day-to-day log returns of each corridor's daily rate.
WITH
-- include: kept_lines
, sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume, coalesce(sum(term), 0.0) AS weighted_amount
  FROM weighted WHERE processed_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT processed_date, base_ccy, quote_ccy, CASE WHEN send_volume = 0 THEN CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(weighted_amount / send_volume) THEN NULL ELSE weighted_amount / send_volume END AS weighted_rate FROM sums
), kept_days AS (
  SELECT * FROM daily WHERE weighted_rate > 0 AND weighted_rate < 'inf'::DOUBLE
), rets AS (
  SELECT *, ln(weighted_rate / lag(weighted_rate) OVER (PARTITION BY base_ccy, quote_ccy ORDER BY processed_date)) AS ret
  FROM kept_days
)
SELECT base_ccy, quote_ccy, count(*) AS n_days, count(ret) AS n_returns, avg(ret) AS mean_return,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
FROM rets GROUP BY 1, 2
