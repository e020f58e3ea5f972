-- Daily weighted rate from amounts received, beside the quoted-rate one.
WITH
-- include: kept_lines
, implied AS (
  SELECT *, CASE WHEN weight = 0 THEN CASE WHEN CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END > 0 THEN 'inf'::DOUBLE WHEN CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END < 0 THEN '-inf'::DOUBLE END WHEN isnan(CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END / weight) THEN NULL ELSE CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END / weight END AS implied_rate
  FROM weighted
), terms AS (
  SELECT *, CASE WHEN is_inverse THEN CASE WHEN implied_rate = 0 THEN CASE WHEN weight > 0 THEN 'inf'::DOUBLE WHEN weight < 0 THEN '-inf'::DOUBLE END WHEN isnan(weight / implied_rate) THEN NULL ELSE weight / implied_rate END
                 ELSE CASE WHEN isnan(weight * implied_rate) THEN NULL ELSE weight * implied_rate END
            END AS implied_term
  FROM implied
), sums AS (
  SELECT processed_date, base_ccy, quote_ccy,
         coalesce(sum(weight), 0.0) AS send_volume,
         coalesce(sum(term), 0.0) AS weighted_amount,
         coalesce(sum(implied_term), 0.0) AS implied_weighted_amount
  FROM terms WHERE processed_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT processed_date, base_ccy, quote_ccy, send_volume,
       CASE WHEN send_volume = 0 THEN CASE WHEN weighted_amount > 0 THEN 'inf'::DOUBLE WHEN weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(weighted_amount / send_volume) THEN NULL ELSE weighted_amount / send_volume END AS weighted_rate,
       implied_weighted_amount,
       CASE WHEN send_volume = 0 THEN CASE WHEN implied_weighted_amount > 0 THEN 'inf'::DOUBLE WHEN implied_weighted_amount < 0 THEN '-inf'::DOUBLE END WHEN isnan(implied_weighted_amount / send_volume) THEN NULL ELSE implied_weighted_amount / send_volume END AS implied_weighted_rate
FROM sums
