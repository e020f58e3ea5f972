-- Successful volume per directed pair seen, configured or not.
SELECT s_fx, r_fx, count(*) AS line_count,
       coalesce(sum(CASE WHEN isnan(s_amount_s_fx) THEN NULL ELSE s_amount_s_fx END), 0.0) AS send_volume,
       coalesce(sum(CASE WHEN isnan(s_amount_usd) THEN NULL ELSE s_amount_usd END), 0.0) AS usd_volume
FROM payments WHERE status = 'Success' GROUP BY 1, 2
