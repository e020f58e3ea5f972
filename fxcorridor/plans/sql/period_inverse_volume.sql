-- Amount sent per directed pair on inverse legs, undated lines included.
WITH
-- include: kept_lines
SELECT s_fx, r_fx, coalesce(sum(weight), 0.0) AS send_volume
FROM weighted
WHERE is_inverse = TRUE
GROUP BY 1, 2
