-- Per day and corridor: total USD, the largest sender and its share.
WITH
-- include: kept_lines
, per_sender AS (
  SELECT processed_date, base_ccy, quote_ccy, sender_id,
         sum(CASE WHEN s_amount_usd IS NULL OR isnan(s_amount_usd) THEN 0.0 ELSE s_amount_usd END) AS usd
  FROM weighted WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
totals AS (
  SELECT processed_date, base_ccy, quote_ccy, sum(usd) AS total_usd FROM per_sender GROUP BY 1, 2, 3
),
best AS (
  SELECT processed_date, base_ccy, quote_ccy, sender_id, usd,
         row_number() OVER (PARTITION BY processed_date, base_ccy, quote_ccy ORDER BY usd DESC, sender_id) AS rn
  FROM per_sender WHERE sender_id IS NOT NULL
)
SELECT t.processed_date, t.base_ccy, t.quote_ccy, t.total_usd,
       b.sender_id AS top_sender_id, coalesce(b.usd, 0.0) AS top_sender_usd,
       CASE WHEN t.total_usd <> 0 THEN coalesce(b.usd, 0.0) / t.total_usd END AS top_share
FROM totals t
LEFT JOIN best b ON b.processed_date = t.processed_date AND b.base_ccy = t.base_ccy
                AND b.quote_ccy = t.quote_ccy AND b.rn = 1
