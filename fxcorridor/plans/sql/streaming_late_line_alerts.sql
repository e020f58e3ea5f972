-- Lines that reached their file two or more days after they were processed.
WITH
-- include: kept_lines
, dated AS (
  SELECT l.txn_id, l.source_file, CAST(l.processed_ts AS DATE) AS processed_date, f.extract_date
  FROM lines l JOIN extract_files f ON l.source_file = f.file_name
  WHERE l.processed_ts IS NOT NULL
)
SELECT txn_id, source_file, processed_date,
       CAST(date_diff('day', processed_date, extract_date) AS INTEGER) AS lag_days
FROM dated
WHERE date_diff('day', processed_date, extract_date) >= 2
