-- Weekly cohorts by first successful payment and their later activity.
WITH
-- include: kept_lines
, weeks AS (
  SELECT DISTINCT sender_id, CAST(date_trunc('week', CAST(processed_ts AS DATE)) AS DATE) AS week
  FROM lines WHERE status = 'Success' AND sender_id IS NOT NULL AND processed_ts IS NOT NULL
),
cohorts AS (SELECT sender_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
active AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
         count(*) AS active_senders
  FROM weeks w JOIN cohorts c USING (sender_id)
  GROUP BY 1, 2
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active_senders,
       a.active_senders / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_week)
