-- Daily weighted rate per corridor and sending partner.
WITH
-- include: kept_lines
, sums AS (
  SELECT w.processed_date, f.partner_code, w.base_ccy, w.quote_ccy,
         count(*) AS line_count,
         coalesce(sum(w.weight), 0.0) AS send_volume,
         coalesce(sum(w.term), 0.0) AS weighted_amount
  FROM weighted w LEFT JOIN extract_files f ON w.source_file = f.file_name
  WHERE w.processed_date IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN send_volume = 0 THEN CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(weighted_amount / send_volume) THEN NULL ELSE weighted_amount / send_volume END AS weighted_rate FROM sums
