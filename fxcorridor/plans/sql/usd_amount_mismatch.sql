-- Lines whose USD amount disagrees with amount x USD rate by more than 0.01.
SELECT * FROM (
  SELECT txn_id, source_file, s_amount_s_fx, s_fx_to_usd, s_amount_usd,
         s_amount_usd - s_amount_s_fx * s_fx_to_usd AS gap
  FROM payments
  WHERE s_amount_s_fx IS NOT NULL AND NOT isnan(s_amount_s_fx)
    AND s_fx_to_usd IS NOT NULL AND NOT isnan(s_fx_to_usd)
    AND s_amount_usd IS NOT NULL AND NOT isnan(s_amount_usd)
) WHERE abs(gap) > 0.01
