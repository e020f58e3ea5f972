-- Daily weighted rate over files that agree with their declared totals; of several deliveries one counts.
WITH
-- include: kept_lines
, landed AS (
  SELECT source_file, count(*) AS n, coalesce(sum(s_amount_usd) FILTER (WHERE NOT isnan(s_amount_usd)), 0.0) AS usd
  FROM payments GROUP BY 1
),
checked AS (
  SELECT f.*, c.declared_lines IS NOT NULL AND coalesce(l.n, 0) = c.declared_lines
              AND coalesce(isnan(c.declared_usd) OR abs(c.declared_usd - coalesce(l.usd, 0.0)) <= 0.005, TRUE) AS complete
  FROM extract_files f LEFT JOIN file_controls c USING (file_name) LEFT JOIN landed l ON l.source_file = f.file_name
),
counting AS (
  SELECT file_name, complete FROM checked
  QUALIFY row_number() OVER (PARTITION BY partner_code, extract_date ORDER BY complete DESC, delivery_no DESC, received_at DESC, file_name DESC) = 1
),
sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight) FILTER (WHERE complete), 0.0) AS send_volume,
         coalesce(sum(term) FILTER (WHERE complete), 0.0) AS weighted_amount,
         count(*) FILTER (WHERE NOT complete) AS waiting_lines
  FROM weighted JOIN counting ON file_name = source_file
  WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT processed_date, base_ccy, quote_ccy, send_volume, weighted_amount,
       CASE WHEN send_volume = 0 THEN
              CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END
            WHEN isnan(weighted_amount / send_volume) THEN NULL
            ELSE weighted_amount / send_volume END AS weighted_rate,
       waiting_lines
FROM sums
