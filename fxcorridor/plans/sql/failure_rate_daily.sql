-- Payments by final status and the failure rate, per processing day and corridor.
WITH
-- include: file_order
, current_lines AS (
  SELECT * EXCLUDE (received_at, rn_last, rn_first) FROM ranked WHERE rn_last = 1
),
-- include: kept_lines from current_lines
, counted AS (
  SELECT processed_date, base_ccy, quote_ccy,
         count(*) AS payments,
         count(*) FILTER (WHERE lower(trim(status, E' \t\n\r\x0B\x0C')) = 'success') AS success_count,
         count(*) FILTER (WHERE lower(trim(status, E' \t\n\r\x0B\x0C')) = 'failed') AS failed_count,
         count(*) FILTER (WHERE lower(trim(status, E' \t\n\r\x0B\x0C')) = 'pending') AS pending_count,
         count(*) FILTER (WHERE lower(trim(status, E' \t\n\r\x0B\x0C')) = 'reversed') AS reversed_count
  FROM labelled
  WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, payments - success_count - failed_count - pending_count - reversed_count AS other_count,
       CASE WHEN success_count + failed_count > 0
            THEN failed_count / (success_count + failed_count) END AS failure_rate
FROM counted
