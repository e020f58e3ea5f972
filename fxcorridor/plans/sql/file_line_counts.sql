-- Per delivered file: lines, kept lines, kept dated lines and distinct payments.
WITH
-- include: kept_lines
, per_file AS (
  SELECT l.source_file, count(*) AS line_count,
         count(*) FILTER (WHERE l.status = 'Success' AND k.s_fx IS NOT NULL) AS kept_lines,
         count(*) FILTER (WHERE l.status = 'Success' AND k.s_fx IS NOT NULL AND l.processed_ts IS NOT NULL) AS kept_dated_lines,
         count(DISTINCT l.txn_id) AS distinct_txn
  FROM lines l LEFT JOIN corridor_lookup k ON l.s_fx = k.s_fx AND l.r_fx = k.r_fx
  GROUP BY 1
)
SELECT f.file_name, f.partner_code, f.extract_date,
       coalesce(p.line_count, 0) AS line_count, coalesce(p.kept_lines, 0) AS kept_lines,
       coalesce(p.kept_dated_lines, 0) AS kept_dated_lines, coalesce(p.distinct_txn, 0) AS distinct_txn
FROM extract_files f LEFT JOIN per_file p ON p.source_file = f.file_name
