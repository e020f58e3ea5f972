-- USD-weighted margin against the mid rate per partner and directed pair.
WITH priced AS (
  SELECT f.partner_code, p.s_fx, p.r_fx, p.s_amount_usd,
         1 - p.client_fx_rate / (p.s_fx_to_usd / p.r_fx_to_usd) AS margin
  FROM payments p LEFT JOIN extract_files f ON p.source_file = f.file_name
  WHERE p.status = 'Success' AND p.s_fx <> p.r_fx
    AND p.client_fx_rate > 0 AND NOT isnan(p.client_fx_rate) AND p.client_fx_rate < 'inf'::DOUBLE
    AND p.s_fx_to_usd > 0 AND NOT isnan(p.s_fx_to_usd) AND p.s_fx_to_usd < 'inf'::DOUBLE
    AND p.r_fx_to_usd > 0 AND NOT isnan(p.r_fx_to_usd) AND p.r_fx_to_usd < 'inf'::DOUBLE
    AND p.s_amount_usd > 0 AND NOT isnan(p.s_amount_usd) AND p.s_amount_usd < 'inf'::DOUBLE
)
SELECT partner_code, s_fx, r_fx, count(*) AS line_count, sum(s_amount_usd) AS usd_volume,
       sum(s_amount_usd * margin) / sum(s_amount_usd) AS avg_margin
FROM priced GROUP BY 1, 2, 3
