-- Kept lines and USD volume per processing day and payout channel.
WITH
-- include: kept_lines
SELECT processed_date, channel, count(*) AS line_count,
       coalesce(sum(CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END), 0.0) AS usd_volume
FROM weighted
WHERE processed_date IS NOT NULL
GROUP BY 1, 2
