-- Daily corridor rate weighted in the base currency on both legs.
WITH
-- include: kept_lines
, sides AS (
  SELECT processed_date, base_ccy, quote_ccy,
    CASE WHEN is_inverse THEN (CASE WHEN isnan(weight * rate) THEN NULL ELSE weight * rate END) ELSE weight END AS bw,
    CASE WHEN is_inverse THEN weight ELSE (CASE WHEN isnan(weight * rate) THEN NULL ELSE weight * rate END) END AS qt
  FROM weighted WHERE processed_date IS NOT NULL
), sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(CASE WHEN bw IS NOT NULL AND qt IS NOT NULL THEN bw END), 0.0) AS base_volume,
         coalesce(sum(CASE WHEN bw IS NOT NULL AND qt IS NOT NULL THEN qt END), 0.0) AS quote_amount
  FROM sides GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN base_volume = 0 THEN CASE WHEN quote_amount > 0 THEN 'inf'::DOUBLE WHEN quote_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(quote_amount / base_volume) THEN NULL ELSE quote_amount / base_volume END AS weighted_rate FROM sums
