-- Running weighted rate per corridor up to each reported day.
WITH
-- include: kept_lines
, daily AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume, coalesce(sum(term), 0.0) AS weighted_amount
  FROM weighted WHERE processed_date IS NOT NULL GROUP BY 1, 2, 3
), cum AS (
  SELECT d.processed_date, d.base_ccy, d.quote_ccy,
         sum(o.send_volume) AS cum_send_volume, sum(o.weighted_amount) AS cum_weighted_amount
  FROM daily d JOIN daily o
    ON o.base_ccy = d.base_ccy AND o.quote_ccy = d.quote_ccy AND o.processed_date <= d.processed_date
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN cum_send_volume = 0 THEN CASE WHEN cum_weighted_amount > 0 THEN 'inf'::DOUBLE WHEN cum_weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(cum_weighted_amount / cum_send_volume) THEN NULL ELSE cum_weighted_amount / cum_send_volume END AS cum_weighted_rate FROM cum
