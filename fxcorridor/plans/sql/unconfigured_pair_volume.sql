-- Successful traffic whose pair matches no configured corridor.
WITH
-- include: kept_lines
SELECT p.s_fx, p.r_fx, count(*) AS line_count,
       coalesce(sum(CASE WHEN isnan(p.s_amount_usd) THEN NULL ELSE p.s_amount_usd END), 0.0) AS usd_volume
FROM payments p
WHERE p.status = 'Success'
  AND NOT EXISTS (SELECT 1 FROM corridor_lookup k WHERE k.s_fx = p.s_fx AND k.r_fx = p.r_fx)
GROUP BY 1, 2
