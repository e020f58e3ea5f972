-- Shared definitions: every payment line with its file's arrival order. Of several lines
-- in one file, the first by its values counts, null and NaN last.
ordered AS (
  SELECT p.*, f.received_at,
         CASE WHEN NOT isnan(p.s_amount_s_fx) THEN p.s_amount_s_fx END AS amount_or_null,
         CASE WHEN NOT isnan(p.client_fx_rate) THEN p.client_fx_rate END AS rate_or_null
  FROM payments p LEFT JOIN extract_files f ON p.source_file = f.file_name
),
ranked AS (
  SELECT * EXCLUDE (amount_or_null, rate_or_null),
    row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC NULLS LAST, source_file DESC,
      status ASC NULLS LAST, dateprocessed ASC NULLS LAST, s_fx ASC NULLS LAST, r_fx ASC NULLS LAST,
      amount_or_null ASC NULLS LAST, rate_or_null ASC NULLS LAST, sender_id ASC NULLS LAST) AS rn_last,
    row_number() OVER (PARTITION BY txn_id ORDER BY received_at ASC NULLS FIRST, source_file ASC) AS rn_first
  FROM ordered
),
-- One status per payment and file: the smallest text, null only when all are null.
file_statuses AS (
  SELECT txn_id, source_file, received_at, min(status) AS status, bool_or(status = 'Pending') AS any_pending,
    row_number() OVER (PARTITION BY txn_id ORDER BY received_at ASC NULLS FIRST, source_file ASC) AS nth,
    row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC NULLS LAST, source_file DESC) AS nth_last
  FROM ordered
  GROUP BY txn_id, source_file, received_at
)
