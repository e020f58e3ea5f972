-- One current row per payment: its line in the latest file, the first file and the line count.
WITH
-- include: file_order
SELECT c.txn_id, c.source_file, c.status, c.s_fx, c.r_fx, c.dateprocessed,
       CASE WHEN isnan(c.s_amount_s_fx) THEN NULL ELSE c.s_amount_s_fx END AS s_amount_s_fx,
       CASE WHEN isnan(c.client_fx_rate) THEN NULL ELSE c.client_fx_rate END AS client_fx_rate,
       f.source_file AS first_file,
       n.line_count
FROM ranked c
JOIN ranked f ON f.txn_id = c.txn_id AND f.rn_first = 1
JOIN (SELECT txn_id, count(*) AS line_count FROM payments GROUP BY txn_id) n ON n.txn_id = c.txn_id
WHERE c.rn_last = 1
