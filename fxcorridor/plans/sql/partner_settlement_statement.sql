-- What each partner owes per month and currency, each successful payment billed once.
WITH
-- include: file_order
SELECT CAST(date_trunc('month', f.extract_date) AS DATE) AS month, f.partner_code,
       upper(regexp_replace(r.s_fx, '^\s+|\s+$', '', 'g')) AS currency,
       count(*) AS payments,
       coalesce(sum(r.s_amount_s_fx) FILTER (WHERE NOT isnan(r.s_amount_s_fx)), 0.0) AS amount_due,
       count(*) FILTER (WHERE r.s_amount_s_fx IS NULL OR isnan(r.s_amount_s_fx)) AS unpriced_payments
FROM ranked r LEFT JOIN extract_files f ON f.file_name = r.source_file
WHERE r.rn_last = 1 AND r.status = 'Success'
GROUP BY 1, 2, 3
