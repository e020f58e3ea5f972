-- Lines, USD volume and distinct senders per processing day and corridor.
WITH
-- include: kept_lines
SELECT processed_date, base_ccy, quote_ccy, count(*) AS line_count,
       coalesce(sum(CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END), 0.0) AS usd_volume,
       count(DISTINCT sender_id) AS distinct_senders
FROM weighted
WHERE processed_date IS NOT NULL
GROUP BY 1, 2, 3
