-- Shared definitions: the corridor lookup and the kept, dated, weighted lines.
corridor_labels AS (
  SELECT least(base_ccy, quote_ccy) AS ccy_lo, greatest(base_ccy, quote_ccy) AS ccy_hi,
         arg_min(base_ccy, corridor_seq) AS base_ccy, arg_min(quote_ccy, corridor_seq) AS quote_ccy
  FROM corridors
  WHERE base_ccy IS NOT NULL AND quote_ccy IS NOT NULL
  GROUP BY 1, 2
),
corridor_lookup AS (
  SELECT base_ccy AS s_fx, quote_ccy AS r_fx, base_ccy, quote_ccy, FALSE AS is_inverse FROM corridor_labels
  UNION ALL
  SELECT quote_ccy, base_ccy, base_ccy, quote_ccy, TRUE FROM corridor_labels WHERE base_ccy <> quote_ccy
),
lines AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(p.dateprocessed,
              '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?')
         THEN try_cast(
              regexp_extract(p.dateprocessed,
                '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?', 1)
              || ' ' ||
              regexp_extract(p.dateprocessed,
                '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?', 2)
              AS TIMESTAMP)
    END AS processed_ts
  FROM payments p
),
labelled AS (
  SELECT l.*, CAST(l.processed_ts AS DATE) AS processed_date,
         k.base_ccy, k.quote_ccy, k.is_inverse
  FROM lines l JOIN corridor_lookup k ON l.s_fx = k.s_fx AND l.r_fx = k.r_fx
),
kept AS (
  SELECT *,
    CASE WHEN isnan(s_amount_s_fx) THEN NULL ELSE s_amount_s_fx END AS weight,
    CASE WHEN isnan(client_fx_rate) THEN NULL ELSE client_fx_rate END AS rate
  FROM labelled
  WHERE status = 'Success'
),
weighted AS (
  SELECT *,
    CASE WHEN is_inverse THEN
           CASE WHEN rate = 0 THEN CASE WHEN weight > 0 THEN 'inf'::DOUBLE WHEN weight < 0 THEN '-inf'::DOUBLE END
                WHEN isnan(weight / rate) THEN NULL
                ELSE weight / rate END
         ELSE CASE WHEN isnan(weight * rate) THEN NULL ELSE weight * rate END
    END AS term
  FROM kept
)
