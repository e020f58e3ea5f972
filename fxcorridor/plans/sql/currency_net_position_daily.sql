-- USD paid in and out per processing day and currency.
WITH
-- include: kept_lines
, paid AS (
  SELECT CAST(processed_ts AS DATE) AS processed_date, s_fx, r_fx,
         CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END AS usd_s,
         CASE WHEN isnan(r_amount_usd) THEN NULL ELSE r_amount_usd END AS usd_r
  FROM lines WHERE status = 'Success' AND processed_ts IS NOT NULL
),
sides AS (
  SELECT processed_date, s_fx AS currency, TRUE AS is_in, usd_s AS usd FROM paid WHERE s_fx IS NOT NULL
  UNION ALL
  SELECT processed_date, r_fx, FALSE, usd_r FROM paid WHERE r_fx IS NOT NULL
),
sums AS (
  SELECT processed_date, currency,
         count(*) FILTER (WHERE is_in) AS lines_in,
         count(*) FILTER (WHERE NOT is_in) AS lines_out,
         coalesce(sum(usd) FILTER (WHERE is_in), 0.0) AS usd_in,
         coalesce(sum(usd) FILTER (WHERE NOT is_in), 0.0) AS usd_out
  FROM sides GROUP BY 1, 2
)
SELECT *, usd_in - usd_out AS net_usd FROM sums
