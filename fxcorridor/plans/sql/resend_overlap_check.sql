-- Each re-sent file against the first delivery of its partner and day, as multisets of lines.
WITH resends AS (
  SELECT r.file_name AS resend_file, f.file_name AS first_file
  FROM extract_files r
  LEFT JOIN extract_files f
    ON f.partner_code = r.partner_code AND f.extract_date = r.extract_date AND f.delivery_no = 1
  WHERE r.delivery_no = 2
), sides AS (
  SELECT resend_file AS source_file, resend_file, 2 AS side FROM resends
  UNION ALL
  SELECT first_file, resend_file, 1 FROM resends WHERE first_file IS NOT NULL
), per_value AS (
  SELECT s.resend_file,
         count(*) FILTER (WHERE s.side = 1) AS n1,
         count(*) FILTER (WHERE s.side = 2) AS n2
  FROM payments p JOIN sides s ON p.source_file = s.source_file
  GROUP BY s.resend_file, txn_id, datecreated, dateprocessed, status, s_fx, s_amount_s_fx, r_fx, r_amount_r_fx, client_fx_rate, s_fx_to_usd, r_fx_to_usd, s_amount_usd, r_amount_usd, sender_id, channel, narration
), per_file AS (
  SELECT resend_file, sum(n1) AS lines_first, sum(n2) AS lines_resend,
         sum(greatest(n1 - n2, 0)) AS only_in_first, sum(greatest(n2 - n1, 0)) AS only_in_resend
  FROM per_value GROUP BY 1
)
SELECT r.resend_file AS file_name,
       CAST(coalesce(lines_first, 0) AS BIGINT) AS lines_first,
       CAST(coalesce(lines_resend, 0) AS BIGINT) AS lines_resend,
       CAST(coalesce(only_in_first, 0) AS BIGINT) AS only_in_first,
       CAST(coalesce(only_in_resend, 0) AS BIGINT) AS only_in_resend
FROM resends r LEFT JOIN per_file p ON p.resend_file = r.resend_file
