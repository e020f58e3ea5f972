-- The period report of the first week's extract files under the earlier column names.
WITH period_payments AS (
  SELECT * FROM payments
  WHERE source_file IN (SELECT file_name FROM extract_files
                        WHERE extract_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-07')
),
-- include: kept_lines from period_payments
, sums AS (
  SELECT base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume,
         coalesce(sum(term), 0.0) AS weighted_amount
  FROM weighted
  WHERE processed_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY base_ccy, quote_ccy) - 1)::BIGINT AS row_index,
       '(''' || base_ccy || ''', ''' || quote_ccy || ''')' AS pair,
       send_volume AS s_amount_s_fx,
       weighted_amount AS received_volume_act,
       CASE WHEN send_volume = 0 THEN
              CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END
            WHEN isnan(weighted_amount / send_volume) THEN NULL
            ELSE weighted_amount / send_volume END AS weighted_rate
FROM sums
