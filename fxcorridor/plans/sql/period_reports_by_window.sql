-- Period weighted rate per corridor for every named window, files chosen by extract day.
WITH
-- include: kept_lines
, in_window AS (
  SELECT r.period_name, w.base_ccy, w.quote_ccy, w.weight, w.term
  FROM weighted w
  JOIN extract_files f ON w.source_file = f.file_name
  JOIN report_periods r ON f.extract_date BETWEEN r.start_date AND r.end_date
  WHERE w.processed_date IS NOT NULL
),
sums AS (
  SELECT period_name, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume,
         coalesce(sum(term), 0.0) AS weighted_amount
  FROM in_window
  GROUP BY 1, 2, 3
)
SELECT period_name, base_ccy, quote_ccy, send_volume, weighted_amount,
       CASE WHEN send_volume = 0 THEN
              CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END
            WHEN isnan(weighted_amount / send_volume) THEN NULL
            ELSE weighted_amount / send_volume END AS weighted_rate
FROM sums
