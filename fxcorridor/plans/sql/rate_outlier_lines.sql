-- Kept lines whose oriented rate strays more than five percent from the day's corridor rate.
WITH
-- include: kept_lines
, sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(term), 0.0) / coalesce(sum(weight), 0.0) AS day_rate
  FROM weighted WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3
),
lines_oriented AS (
  SELECT txn_id, source_file, processed_date, base_ccy, quote_ccy,
         CASE WHEN is_inverse THEN 1 / client_fx_rate ELSE client_fx_rate END AS oriented_rate
  FROM weighted
  WHERE processed_date IS NOT NULL AND client_fx_rate > 0 AND NOT isnan(client_fx_rate)
    AND client_fx_rate < 'inf'::DOUBLE
)
SELECT l.txn_id, l.source_file, l.processed_date, l.base_ccy, l.quote_ccy, l.oriented_rate, s.day_rate,
       l.oriented_rate / s.day_rate - 1 AS deviation
FROM lines_oriented l JOIN sums s USING (processed_date, base_ccy, quote_ccy)
WHERE s.day_rate > 0 AND NOT isnan(s.day_rate) AND s.day_rate < 'inf'::DOUBLE
  AND abs(l.oriented_rate / s.day_rate - 1) > 0.05
