-- Validation reasons per line, in their listed order.
reasoned AS (
  SELECT l.*, list_filter([
      CASE WHEN l.processed_ts IS NULL THEN 'bad_date' END,
      CASE WHEN l.status IS NULL OR l.status NOT IN ('Success', 'Failed', 'Pending', 'Reversed') THEN 'bad_status' END,
      CASE WHEN l.s_fx IS NULL OR l.r_fx IS NULL
             OR NOT regexp_full_match(l.s_fx, '[A-Z]{3}') OR NOT regexp_full_match(l.r_fx, '[A-Z]{3}') THEN 'bad_currency' END,
      CASE WHEN l.s_amount_s_fx IS NULL OR isnan(l.s_amount_s_fx) THEN 'bad_amount' END,
      CASE WHEN l.client_fx_rate IS NULL OR isnan(l.client_fx_rate) OR l.client_fx_rate <= 0 THEN 'bad_rate' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM lines l
)
