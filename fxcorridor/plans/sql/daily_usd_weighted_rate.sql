-- Daily corridor rate with each line weighted by its USD amount.
WITH
-- include: kept_lines
, lines_usd AS (
  SELECT processed_date, base_ccy, quote_ccy, s_amount_usd AS usd,
         CASE WHEN is_inverse THEN CASE WHEN rate = 0 THEN CASE WHEN 1.0 > 0 THEN 'inf'::DOUBLE WHEN 1.0 < 0 THEN '-inf'::DOUBLE END WHEN isnan(1.0 / rate) THEN NULL ELSE 1.0 / rate END ELSE rate END AS oriented
  FROM weighted
  WHERE processed_date IS NOT NULL AND s_amount_usd IS NOT NULL AND NOT isnan(s_amount_usd) AND rate IS NOT NULL
), sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(usd), 0.0) AS usd_volume,
         coalesce(sum(CASE WHEN isnan(usd * oriented) THEN NULL ELSE usd * oriented END), 0.0) AS usd_weighted_amount
  FROM lines_usd GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN usd_volume = 0 THEN CASE WHEN usd_weighted_amount > 0 THEN 'inf'::DOUBLE WHEN usd_weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(usd_weighted_amount / usd_volume) THEN NULL ELSE usd_weighted_amount / usd_volume END AS usd_weighted_rate FROM sums
