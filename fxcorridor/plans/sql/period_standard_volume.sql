-- Amount sent per directed pair on standard legs, undated lines included.
WITH
-- include: kept_lines
SELECT s_fx, r_fx, coalesce(sum(weight), 0.0) AS send_volume
FROM weighted
WHERE is_inverse = FALSE
GROUP BY 1, 2
