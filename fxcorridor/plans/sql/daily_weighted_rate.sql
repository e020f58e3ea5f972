-- Weighted client rate per processing day and corridor.
WITH
-- include: kept_lines
, sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume,
         coalesce(sum(term), 0.0) AS weighted_amount
  FROM weighted
  WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT processed_date, base_ccy, quote_ccy, send_volume, weighted_amount,
       CASE WHEN send_volume = 0 THEN
              CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END
            WHEN isnan(weighted_amount / send_volume) THEN NULL
            ELSE weighted_amount / send_volume END AS weighted_rate
FROM sums
