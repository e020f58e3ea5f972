-- Every partner and day without a delivered file.
WITH bounds AS (SELECT min(extract_date) AS lo, max(extract_date) AS hi FROM extract_files),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
partners AS (SELECT DISTINCT partner_code FROM extract_files)
SELECT p.partner_code, days.d AS missing_date
FROM partners p, days
WHERE NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.partner_code = p.partner_code AND f.extract_date = days.d)
