-- Payments once reported Pending that ended in another status, and how long that took.
WITH
-- include: file_order
, pending AS (
  SELECT txn_id, source_file, received_at,
         row_number() OVER (PARTITION BY txn_id ORDER BY received_at, source_file) AS rn
  FROM file_statuses WHERE any_pending
)
SELECT c.txn_id, p.source_file AS pending_file, c.source_file AS final_file, c.status AS final_status,
       date_diff('microsecond', p.received_at, c.received_at) / 3600000000.0 AS resolution_hours
FROM file_statuses c JOIN pending p ON p.txn_id = c.txn_id AND p.rn = 1
WHERE c.nth_last = 1 AND c.status IS DISTINCT FROM 'Pending'
