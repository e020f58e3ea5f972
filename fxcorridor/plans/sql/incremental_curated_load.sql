-- Every kept line of every file in the curated layout.
WITH
-- include: kept_lines
SELECT source_file, txn_id, processed_ts AS dateprocessed, processed_date, status, s_fx, r_fx,
       weight AS s_amount_s_fx,
       CASE WHEN isnan(r_amount_r_fx) THEN NULL ELSE r_amount_r_fx END AS r_amount_r_fx,
       rate AS client_fx_rate, base_ccy, quote_ccy, is_inverse
FROM weighted
