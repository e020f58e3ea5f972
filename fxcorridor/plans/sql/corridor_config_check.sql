-- Problems of the corridor configuration, one row per line and problem.
SELECT a.corridor_seq, 'repeat' AS problem FROM corridors a
WHERE EXISTS (SELECT 1 FROM corridors b WHERE b.base_ccy = a.base_ccy AND b.quote_ccy = a.quote_ccy AND b.corridor_seq < a.corridor_seq)
UNION ALL
SELECT a.corridor_seq, 'opposed' FROM corridors a
WHERE EXISTS (SELECT 1 FROM corridors b WHERE b.base_ccy = a.quote_ccy AND b.quote_ccy = a.base_ccy AND b.corridor_seq < a.corridor_seq)
UNION ALL
SELECT corridor_seq, 'same_currency' FROM corridors WHERE base_ccy = quote_ccy
UNION ALL
SELECT corridor_seq, 'bad_code' FROM corridors
WHERE NOT coalesce(regexp_full_match(base_ccy, '[A-Z]{3}') AND regexp_full_match(quote_ccy, '[A-Z]{3}'), FALSE)
