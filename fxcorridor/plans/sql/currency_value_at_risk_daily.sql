-- Loss of each day's currency positions under all daily currency moves seen so far.
WITH
-- include: kept_lines
, paid AS (
  SELECT CAST(processed_ts AS DATE) AS day, upper(regexp_replace(s_fx, '^\s+|\s+$', '', 'g')) AS s, upper(regexp_replace(r_fx, '^\s+|\s+$', '', 'g')) AS r,
         CASE WHEN NOT isnan(s_amount_usd) THEN s_amount_usd END AS usd_s, CASE WHEN NOT isnan(r_amount_usd) THEN r_amount_usd END AS usd_r,
         CASE WHEN isfinite(s_fx_to_usd) AND s_fx_to_usd > 0 THEN s_fx_to_usd END AS rate
  FROM lines WHERE status = 'Success' AND processed_ts IS NOT NULL
),
days AS (SELECT DISTINCT day FROM paid),
currencies AS (SELECT s AS currency FROM paid WHERE s IS NOT NULL UNION SELECT r FROM paid WHERE r IS NOT NULL),
grid AS (
  SELECT day, currency,
         coalesce((SELECT sum(usd_s) FROM paid p WHERE p.day = d.day AND s = currency), 0)
         - coalesce((SELECT sum(usd_r) FROM paid p WHERE p.day = d.day AND r = currency), 0) AS position,
         (SELECT median(rate) FROM paid p WHERE p.day = d.day AND s = currency) AS median_rate
  FROM days d, currencies
),
valued AS (
  SELECT *, last_value(median_rate IGNORE NULLS) OVER (PARTITION BY currency ORDER BY day ROWS UNBOUNDED PRECEDING) AS value FROM grid
),
moves AS (
  SELECT *, CASE WHEN currency = 'USD' THEN 0 ELSE coalesce(value / lag(value) OVER (PARTITION BY currency ORDER BY day) - 1, 0) END AS move
  FROM valued
),
losses AS (
  SELECT p.day, m.day AS scenario, -sum(p.position * m.move) AS loss
  FROM moves p JOIN moves m ON m.currency = p.currency AND m.day <= p.day AND m.day > (SELECT min(day) FROM days)
  GROUP BY 1, 2
)
SELECT day AS processed_date, count(*) AS scenarios,
       list_sort(list(loss))[CAST((count(*) * 95 + 99) // 100 AS INTEGER)] AS var_95, max(loss) AS worst_loss
FROM losses GROUP BY day
