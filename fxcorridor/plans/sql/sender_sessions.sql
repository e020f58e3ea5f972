-- Activity sessions per sender, split by gaps of more than 30 minutes.
WITH
-- include: kept_lines
, pay AS (
  SELECT sender_id, txn_id, min(date_trunc('second', processed_ts)) AS t
  FROM lines WHERE status = 'Success' AND sender_id IS NOT NULL AND processed_ts IS NOT NULL
  GROUP BY 1, 2
),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY sender_id ORDER BY t, txn_id) IS NULL
                   OR date_diff('second', lag(t) OVER (PARTITION BY sender_id ORDER BY t, txn_id), t) > 1800
                 THEN 1 ELSE 0 END AS is_start
  FROM pay
),
numbered AS (
  SELECT *, CAST(sum(is_start) OVER (PARTITION BY sender_id ORDER BY t, txn_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM marked
)
SELECT sender_id, session_no, min(t) AS session_start, max(t) AS session_end, count(*) AS payment_count
FROM numbered GROUP BY 1, 2
