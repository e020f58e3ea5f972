-- Pairs of distinct successful payments of one sender with equal currencies and amount, created within ten minutes.
WITH q AS (
  SELECT DISTINCT sender_id, s_fx, r_fx, s_amount_s_fx, txn_id, CAST(datecreated AS TIMESTAMP) AS created
  FROM payments
  WHERE status = 'Success' AND sender_id IS NOT NULL AND s_amount_s_fx IS NOT NULL AND NOT isnan(s_amount_s_fx)
    AND s_fx IS NOT NULL AND r_fx IS NOT NULL
    AND regexp_full_match(datecreated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_cast(datecreated AS TIMESTAMP) IS NOT NULL
)
SELECT a.sender_id, a.txn_id AS txn_id_a, b.txn_id AS txn_id_b,
       min(abs(date_diff('second', a.created, b.created)))::BIGINT AS gap_seconds
FROM q a JOIN q b
  ON a.sender_id = b.sender_id AND a.s_fx = b.s_fx AND a.r_fx = b.r_fx AND a.s_amount_s_fx = b.s_amount_s_fx
 AND a.txn_id < b.txn_id AND abs(date_diff('second', a.created, b.created)) <= 600
GROUP BY 1, 2, 3
