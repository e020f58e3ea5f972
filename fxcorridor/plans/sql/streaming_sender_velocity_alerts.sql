-- Sender-hours with more than 20 distinct successful payments.
WITH
-- include: kept_lines
, paid AS (
  SELECT DISTINCT sender_id, date_trunc('hour', processed_ts) AS hour_start, txn_id
  FROM lines
  WHERE status = 'Success' AND sender_id IS NOT NULL AND processed_ts IS NOT NULL
)
SELECT sender_id, hour_start, count(*) AS payment_count
FROM paid
GROUP BY 1, 2
HAVING count(*) > 20
