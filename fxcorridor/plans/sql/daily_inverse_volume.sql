-- Amount sent per processing day and directed pair on inverse legs.
WITH
-- include: kept_lines
SELECT processed_date, s_fx, r_fx, coalesce(sum(weight), 0.0) AS send_volume
FROM weighted
WHERE is_inverse = TRUE AND processed_date IS NOT NULL
GROUP BY 1, 2, 3
