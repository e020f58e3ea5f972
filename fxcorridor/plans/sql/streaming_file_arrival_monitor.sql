-- Per partner: files received, re-sends, first and last extract day, last arrival.
SELECT partner_code,
       count(*) AS files_received,
       count(*) FILTER (WHERE delivery_no = 2) AS resends,
       min(extract_date) AS first_extract_date,
       max(extract_date) AS last_extract_date,
       max(received_at) AS last_received_at
FROM extract_files
GROUP BY 1
