-- Published daily figures that a later run of the stored report changed.
WITH
-- include: kept_lines
,
-- include: runs
, sums AS (
  SELECT run_id, processed_date, base_ccy, quote_ccy, count(*) AS n,
         coalesce(sum(weight), 0.0) AS volume, coalesce(sum(term), 0.0) AS amount
  FROM read_lines GROUP BY 1, 2, 3, 4
),
reports AS (
  SELECT *, CASE WHEN volume = 0 THEN CASE WHEN amount > 0 THEN 'inf'::DOUBLE WHEN amount < 0 THEN '-inf'::DOUBLE END
                 WHEN isnan(amount / volume) THEN NULL ELSE amount / volume END AS rate
  FROM sums
)
SELECT n.run_id, n.processed_date, n.base_ccy, n.quote_ccy, w.replaced_run_id, n.n - coalesce(o.n, 0) AS added_lines,
       o.volume AS old_send_volume, n.volume AS new_send_volume, o.rate AS old_rate, n.rate AS new_rate
FROM reports n
JOIN written w ON w.run_id = n.run_id AND w.processed_date = n.processed_date AND w.replaced_run_id IS NOT NULL
LEFT JOIN reports o ON o.run_id = w.replaced_run_id AND o.processed_date = n.processed_date
  AND o.base_ccy = n.base_ccy AND o.quote_ccy = n.quote_ccy
WHERE n.n > coalesce(o.n, 0)
