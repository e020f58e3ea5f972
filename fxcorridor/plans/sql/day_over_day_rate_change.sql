-- Each corridor's daily weighted rate against its previous reported day.
WITH
-- include: kept_lines
, sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume, coalesce(sum(term), 0.0) AS weighted_amount
  FROM weighted WHERE processed_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT processed_date, base_ccy, quote_ccy, CASE WHEN send_volume = 0 THEN CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(weighted_amount / send_volume) THEN NULL ELSE weighted_amount / send_volume END AS weighted_rate FROM sums
), prev AS (
  SELECT *, lag(processed_date) OVER w AS prev_date, lag(weighted_rate) OVER w AS prev_rate
  FROM daily WINDOW w AS (PARTITION BY base_ccy, quote_ccy ORDER BY processed_date)
)
SELECT processed_date, base_ccy, quote_ccy, weighted_rate, prev_date, prev_rate,
       CASE WHEN weighted_rate IS NOT NULL AND prev_rate IS NOT NULL
             AND weighted_rate <> 0 AND prev_rate <> 0
             AND abs(weighted_rate) < 'inf'::DOUBLE AND abs(prev_rate) < 'inf'::DOUBLE
            THEN weighted_rate / prev_rate - 1 END AS rate_change
FROM prev
