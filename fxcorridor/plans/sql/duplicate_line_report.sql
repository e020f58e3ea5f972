-- Groups of lines repeated verbatim inside one file.
SELECT txn_id, source_file, count(*) AS copies
FROM payments
GROUP BY txn_id, source_file, datecreated, dateprocessed, status, s_fx, s_amount_s_fx, r_fx, r_amount_r_fx, client_fx_rate, s_fx_to_usd, r_fx_to_usd, s_amount_usd, r_amount_usd, sender_id, channel, narration
HAVING count(*) > 1
