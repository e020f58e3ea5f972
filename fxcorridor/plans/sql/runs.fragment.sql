-- Lines that each run of the stored daily report reads, and the days it writes.
read_lines AS (
  SELECT r.run_id, r.started_at, w.*
  FROM report_runs r
  JOIN weighted w ON w.processed_date BETWEEN r.start_date AND r.end_date
  JOIN extract_files f ON f.file_name = w.source_file AND f.received_at <= r.started_at
),
written AS (
  SELECT *, lag(run_id) OVER (PARTITION BY processed_date ORDER BY started_at, run_id) AS replaced_run_id
  FROM (SELECT run_id, started_at, processed_date, list_sort(list(DISTINCT source_file)) AS source_files
        FROM read_lines GROUP BY 1, 2, 3)
)
