-- Direct daily rate between two non-USD currencies against the cross rate through USD.
WITH
-- include: kept_lines
, dr AS (
  SELECT CAST(processed_ts AS DATE) AS d, s_fx, r_fx,
         sum(s_amount_s_fx * client_fx_rate) / sum(s_amount_s_fx) AS rate
  FROM lines
  WHERE status = 'Success' AND processed_ts IS NOT NULL
    AND s_amount_s_fx > 0 AND NOT isnan(s_amount_s_fx) AND s_amount_s_fx < 'inf'::DOUBLE
    AND client_fx_rate > 0 AND NOT isnan(client_fx_rate) AND client_fx_rate < 'inf'::DOUBLE
  GROUP BY 1, 2, 3
)
SELECT x.d AS processed_date, x.s_fx, x.r_fx, x.rate AS direct_rate, b.rate / a.rate AS cross_rate,
       x.rate / (b.rate / a.rate) - 1 AS gap
FROM dr x
JOIN dr a ON a.d = x.d AND a.s_fx = 'USD' AND a.r_fx = x.s_fx
JOIN dr b ON b.d = x.d AND b.s_fx = 'USD' AND b.r_fx = x.r_fx
WHERE x.s_fx <> 'USD' AND x.r_fx <> 'USD' AND x.s_fx <> x.r_fx
