-- Client-rate term sums per processing day and directed pair.
WITH
-- include: kept_lines
SELECT processed_date, s_fx, r_fx, coalesce(sum(term), 0.0) AS weighted_amount
FROM weighted
WHERE processed_date IS NOT NULL
GROUP BY 1, 2, 3
