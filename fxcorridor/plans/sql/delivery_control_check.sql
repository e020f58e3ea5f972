-- Every delivered or declared extract file against its declared totals.
WITH landed AS (
  SELECT source_file, count(*) AS n, coalesce(sum(s_amount_usd) FILTER (WHERE NOT isnan(s_amount_usd)), 0.0) AS usd
  FROM payments GROUP BY 1
)
SELECT file_name, c.declared_lines, coalesce(l.n, 0) AS landed_lines, c.declared_usd, coalesce(l.usd, 0.0) AS landed_usd,
       CASE WHEN f.delivery_no IS NULL THEN 'missing'
            WHEN c.declared_lines IS NULL THEN 'undeclared'
            WHEN coalesce(l.n, 0) < c.declared_lines THEN 'short'
            WHEN coalesce(l.n, 0) > c.declared_lines THEN 'long'
            WHEN NOT isnan(c.declared_usd) AND abs(c.declared_usd - coalesce(l.usd, 0.0)) > 0.005 THEN 'altered'
            ELSE 'complete' END AS result
FROM extract_files f FULL JOIN file_controls c USING (file_name)
LEFT JOIN landed l ON l.source_file = file_name
