-- Lines per extract day by days between processing and the file.
WITH
-- include: kept_lines
SELECT f.extract_date, CAST(datediff('day', CAST(l.processed_ts AS DATE), f.extract_date) AS INTEGER) AS lag_days,
       count(*) AS line_count
FROM lines l LEFT JOIN extract_files f ON l.source_file = f.file_name
WHERE l.processed_ts IS NOT NULL
GROUP BY 1, 2
