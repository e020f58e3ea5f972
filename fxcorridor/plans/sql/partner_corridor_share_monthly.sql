-- Each partner's share of a corridor's monthly kept USD volume.
WITH
-- include: kept_lines
, per_partner AS (
  SELECT CAST(date_trunc('month', processed_date) AS DATE) AS month, w.base_ccy, w.quote_ccy, f.partner_code,
         count(*) AS line_count,
         coalesce(sum(CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END), 0.0) AS usd_volume
  FROM weighted w JOIN extract_files f ON w.source_file = f.file_name
  WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN sum(usd_volume) OVER (PARTITION BY month, base_ccy, quote_ccy) <> 0
               THEN usd_volume / sum(usd_volume) OVER (PARTITION BY month, base_ccy, quote_ccy) END AS share
FROM per_partner
