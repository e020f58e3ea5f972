-- Successful send volume net of reversed volume per day and corridor.
WITH
-- include: kept_lines
, amounts AS (
  SELECT processed_date, base_ccy, quote_ccy, status,
         CASE WHEN isnan(s_amount_s_fx) THEN NULL ELSE s_amount_s_fx END AS amount
  FROM labelled
  WHERE status IN ('Success', 'Reversed') AND processed_date IS NOT NULL
),
sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0.0) AS success_volume,
         coalesce(sum(abs(amount)) FILTER (WHERE status = 'Reversed'), 0.0) AS reversed_volume
  FROM amounts
  GROUP BY 1, 2, 3
)
SELECT *, success_volume - reversed_volume AS net_volume FROM sums
