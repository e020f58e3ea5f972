-- Payments not settled within 60 hours after they were first reported pending.
WITH placed AS (
  SELECT p.txn_id, p.source_file, f.received_at, lower(trim(p.status, E' \t\n\r\x0B\x0C')) AS status
  FROM payments p JOIN extract_files f ON f.file_name = p.source_file
),
pending AS (
  SELECT txn_id, source_file AS pending_file, received_at AS pending_since FROM placed WHERE status = 'pending'
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, source_file) = 1
),
settled AS (
  SELECT txn_id, min(received_at) AS settled_at FROM placed WHERE status IN ('success', 'failed', 'reversed') GROUP BY 1
)
SELECT txn_id, pending_file, pending_since, settled_at
FROM pending LEFT JOIN settled USING (txn_id)
WHERE pending_since + INTERVAL 60 HOUR < (SELECT max(received_at) FROM placed)
  AND (settled_at IS NULL OR settled_at > pending_since + INTERVAL 60 HOUR)
