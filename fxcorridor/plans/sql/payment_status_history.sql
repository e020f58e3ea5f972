-- Versions of each payment's status across files, a new version at each change.
WITH per_file AS (
  SELECT p.txn_id, p.source_file, f.received_at, min(p.status) AS status
  FROM payments p JOIN extract_files f ON p.source_file = f.file_name
  GROUP BY 1, 2, 3
),
marked AS (
  SELECT *,
    lag(status) OVER w AS prev_status,
    row_number() OVER w AS rn
  FROM per_file
  WINDOW w AS (PARTITION BY txn_id ORDER BY received_at, source_file)
),
starts AS (
  SELECT * FROM marked WHERE rn = 1 OR status IS DISTINCT FROM prev_status
)
SELECT txn_id, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to,
       status, source_file,
       lead(received_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY txn_id ORDER BY received_at, source_file)
