-- Per kept line: implied rate from the amounts and the term it gives on the line's leg.
WITH
-- include: kept_lines
, implied AS (
  SELECT *, CASE WHEN weight = 0 THEN CASE WHEN CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END > 0 THEN 'inf'::DOUBLE WHEN CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END < 0 THEN '-inf'::DOUBLE END WHEN isnan(CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END / weight) THEN NULL ELSE CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END / weight END AS implied_rate
  FROM weighted
)
SELECT txn_id, source_file, s_fx, r_fx, is_inverse, implied_rate,
       CASE WHEN is_inverse THEN CASE WHEN implied_rate = 0 THEN CASE WHEN weight > 0 THEN 'inf'::DOUBLE WHEN weight < 0 THEN '-inf'::DOUBLE END WHEN isnan(weight / implied_rate) THEN NULL ELSE weight / implied_rate END
            ELSE CASE WHEN isnan(weight * implied_rate) THEN NULL ELSE weight * implied_rate END
       END AS implied_weighted_amount
FROM implied
