-- Active and first-time senders per day and corridor.
WITH
-- include: kept_lines
, per_day AS (
  SELECT processed_date, base_ccy, quote_ccy, sender_id,
         coalesce(sum(CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END), 0.0) AS usd
  FROM weighted WHERE processed_date IS NOT NULL AND sender_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
firsts AS (
  SELECT base_ccy, quote_ccy, sender_id, min(processed_date) AS first_day FROM per_day GROUP BY 1, 2, 3
)
SELECT d.processed_date, d.base_ccy, d.quote_ccy,
       count(*) AS active_senders,
       count(*) FILTER (WHERE d.processed_date = f.first_day) AS new_senders,
       coalesce(sum(d.usd) FILTER (WHERE d.processed_date = f.first_day), 0.0) AS new_sender_usd
FROM per_day d JOIN firsts f USING (base_ccy, quote_ccy, sender_id)
GROUP BY 1, 2, 3
