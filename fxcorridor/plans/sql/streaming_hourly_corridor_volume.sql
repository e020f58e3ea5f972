-- Kept-line count and send volume per processing hour and corridor.
WITH
-- include: kept_lines
SELECT date_trunc('hour', processed_ts) AS processed_hour, base_ccy, quote_ccy,
       count(*) AS line_count, coalesce(sum(weight), 0.0) AS send_volume
FROM weighted
WHERE processed_ts IS NOT NULL
GROUP BY 1, 2, 3
