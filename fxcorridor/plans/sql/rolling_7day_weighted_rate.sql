-- Trailing seven-calendar-day weighted rate per corridor from the daily sums.
WITH
-- include: kept_lines
, daily AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume, coalesce(sum(term), 0.0) AS weighted_amount
  FROM weighted WHERE processed_date IS NOT NULL GROUP BY 1, 2, 3
), win AS (
  SELECT d.processed_date, d.base_ccy, d.quote_ccy,
         sum(o.send_volume) AS send_volume_7d, sum(o.weighted_amount) AS weighted_amount_7d
  FROM daily d JOIN daily o
    ON o.base_ccy = d.base_ccy AND o.quote_ccy = d.quote_ccy
   AND o.processed_date BETWEEN d.processed_date - INTERVAL 6 DAY AND d.processed_date
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN send_volume_7d = 0 THEN CASE WHEN weighted_amount_7d > 0 THEN 'inf'::DOUBLE WHEN weighted_amount_7d < 0 THEN '-inf'::DOUBLE END WHEN isnan(weighted_amount_7d / send_volume_7d) THEN NULL ELSE weighted_amount_7d / send_volume_7d END AS weighted_rate_7d FROM win
