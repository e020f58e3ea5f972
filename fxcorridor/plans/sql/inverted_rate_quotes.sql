-- Lines whose client rate is nearer the reciprocal of the implied rate.
WITH priced AS (
  SELECT txn_id, source_file, s_fx, r_fx, client_fx_rate, r_amount_r_fx / s_amount_s_fx AS implied_rate
  FROM payments
  WHERE s_fx <> r_fx
    AND s_amount_s_fx > 0 AND NOT isnan(s_amount_s_fx) AND s_amount_s_fx < 'inf'::DOUBLE
    AND r_amount_r_fx > 0 AND NOT isnan(r_amount_r_fx) AND r_amount_r_fx < 'inf'::DOUBLE
    AND client_fx_rate > 0 AND NOT isnan(client_fx_rate) AND client_fx_rate < 'inf'::DOUBLE
)
SELECT * FROM priced
WHERE abs(ln(client_fx_rate * implied_rate)) < abs(ln(client_fx_rate / implied_rate))
