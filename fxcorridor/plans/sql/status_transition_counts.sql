-- Payments counted by the status of their earliest and latest file.
WITH
-- include: file_order
SELECT f.status AS first_status, l.status AS final_status, count(*) AS txn_count
FROM file_statuses f JOIN file_statuses l ON f.txn_id = l.txn_id AND l.nth_last = 1
WHERE f.nth = 1
GROUP BY 1, 2
