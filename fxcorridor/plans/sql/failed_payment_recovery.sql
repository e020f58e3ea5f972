-- Each failed payment with the soonest equal successful payment within 24 hours.
WITH attempts AS (
  SELECT *, try_cast(datecreated AS TIMESTAMP) AS created
  FROM payments
  WHERE regexp_full_match(datecreated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT isnan(s_amount_s_fx)
    AND sender_id IS NOT NULL AND s_fx IS NOT NULL AND r_fx IS NOT NULL
),
failed AS (
  SELECT DISTINCT txn_id, sender_id, s_fx, r_fx, s_amount_s_fx, created FROM attempts
  WHERE status = 'Failed' AND created IS NOT NULL
    AND txn_id NOT IN (SELECT txn_id FROM payments WHERE status = 'Success')
),
waits AS (
  SELECT f.txn_id, s.txn_id AS retry_txn_id, date_diff('second', f.created, s.created) AS wait_seconds
  FROM failed f JOIN attempts s ON s.status = 'Success' AND s.sender_id = f.sender_id AND s.s_fx = f.s_fx
    AND s.r_fx = f.r_fx AND s.s_amount_s_fx = f.s_amount_s_fx
    AND s.created BETWEEN f.created AND f.created + INTERVAL 24 HOUR
),
best AS (
  SELECT * FROM waits QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY wait_seconds, retry_txn_id) = 1
)
SELECT txn_id, retry_txn_id, wait_seconds FROM (SELECT DISTINCT txn_id FROM failed) LEFT JOIN best USING (txn_id)
