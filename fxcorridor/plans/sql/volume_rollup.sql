-- Kept-line volumes by day and corridor, by corridor and overall.
WITH
-- include: kept_lines
, dated AS (
  SELECT processed_date, base_ccy, quote_ccy, weight,
         CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END AS usd
  FROM weighted WHERE processed_date IS NOT NULL
)
SELECT 'day_corridor' AS level, processed_date, base_ccy, quote_ccy, count(*) AS line_count,
       coalesce(sum(weight), 0.0) AS send_volume, coalesce(sum(usd), 0.0) AS usd_volume
FROM dated GROUP BY 2, 3, 4
UNION ALL
SELECT 'corridor', NULL, base_ccy, quote_ccy, count(*), coalesce(sum(weight), 0.0), coalesce(sum(usd), 0.0)
FROM dated GROUP BY 3, 4
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), coalesce(sum(weight), 0.0), coalesce(sum(usd), 0.0)
FROM dated HAVING count(*) > 0
