-- Line count per raw status spelling, and whether the exact filter keeps it.
SELECT status, count(*) AS line_count,
       coalesce(status = 'Success', FALSE) AS kept,
       lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS normalized
FROM payments GROUP BY status
