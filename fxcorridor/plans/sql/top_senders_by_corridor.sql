-- The ten largest senders per corridor by USD volume.
WITH
-- include: kept_lines
, per_sender AS (
  SELECT base_ccy, quote_ccy, sender_id,
         coalesce(sum(CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END), 0.0) AS usd_volume
  FROM weighted WHERE sender_id IS NOT NULL
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY base_ccy, quote_ccy ORDER BY usd_volume DESC, sender_id) AS INTEGER) AS rank
  FROM per_sender
)
SELECT base_ccy, quote_ccy, rank, sender_id, usd_volume FROM ranked WHERE rank <= 10
