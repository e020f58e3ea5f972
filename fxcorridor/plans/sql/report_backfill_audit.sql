-- Days that each run of the stored daily report wrote, the run replaced and the files read.
WITH
-- include: kept_lines
,
-- include: runs
SELECT r.run_id, r.started_at, w.processed_date, w.replaced_run_id, coalesce(w.source_files, []) AS source_files
FROM report_runs r LEFT JOIN written w ON w.run_id = r.run_id
