-- Each month's change of a corridor's weighted rate, by partner and leg: changed rates and shifted volume.
WITH
-- include: kept_lines
, monthly AS (
  SELECT CAST(date_trunc('month', processed_date) AS DATE) AS month, base_ccy, quote_ccy, f.partner_code,
         CASE WHEN is_inverse THEN 'inverse' ELSE 'standard' END AS leg,
         coalesce(sum(weight), 0) AS v, coalesce(sum(term), 0) AS terms
  FROM weighted w LEFT JOIN extract_files f ON f.file_name = w.source_file
  WHERE processed_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
corridor AS (
  SELECT month, base_ccy, quote_ccy, sum(v) AS total, sum(terms) / nullif(sum(v), 0) AS rate FROM monthly GROUP BY 1, 2, 3
),
steps AS (
  SELECT month, base_ccy, quote_ccy, total AS total1, rate AS rate1, lag(month) OVER w AS before, lag(total) OVER w AS total0, lag(rate) OVER w AS rate0
  FROM corridor WINDOW w AS (PARTITION BY base_ccy, quote_ccy ORDER BY month)
),
segments AS (
  SELECT DISTINCT s.*, m.partner_code, m.leg
  FROM steps s JOIN monthly m ON m.base_ccy = s.base_ccy AND m.quote_ccy = s.quote_ccy AND m.month IN (s.month, s.before)
  WHERE s.before IS NOT NULL
),
sides AS (
  SELECT s.*, (rate0 + rate1) / 2 AS middle,
         a.v / nullif(total0, 0) AS w0, b.v / nullif(total1, 0) AS w1, a.terms / nullif(a.v, 0) AS r0, b.terms / nullif(b.v, 0) AS r1,
         coalesce(a.v, 0) <> 0 AS has0, coalesce(b.v, 0) <> 0 AS has1
  FROM segments s
  LEFT JOIN monthly a ON (a.month, a.base_ccy, a.quote_ccy, a.leg) = (s.before, s.base_ccy, s.quote_ccy, s.leg) AND a.partner_code IS NOT DISTINCT FROM s.partner_code
  LEFT JOIN monthly b ON (b.month, b.base_ccy, b.quote_ccy, b.leg) = (s.month, s.base_ccy, s.quote_ccy, s.leg) AND b.partner_code IS NOT DISTINCT FROM s.partner_code
),
effects AS (
  SELECT month, base_ccy, quote_ccy, partner_code, leg,
         CASE WHEN has0 AND has1 THEN (w0 + w1) / 2 * (r1 - r0) ELSE 0 END AS rate_effect,
         CASE WHEN has0 AND has1 THEN (w1 - w0) * ((r0 + r1) / 2 - middle)
              ELSE CASE WHEN has1 THEN w1 * (r1 - middle) ELSE 0 END - CASE WHEN has0 THEN w0 * (r0 - middle) ELSE 0 END END AS mix_effect
  FROM sides
)
SELECT month, base_ccy, quote_ccy, partner_code, leg,
       CASE WHEN isfinite(rate_effect) THEN rate_effect END AS rate_effect, CASE WHEN isfinite(mix_effect) THEN mix_effect END AS mix_effect
FROM effects
