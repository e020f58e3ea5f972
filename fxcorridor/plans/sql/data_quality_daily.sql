-- Kept lines per extract day and corridor that shift or drop out of the rate.
WITH
-- include: kept_lines
SELECT f.extract_date, k.base_ccy, k.quote_ccy,
       count(*) AS kept_lines,
       count(*) FILTER (WHERE k.processed_date IS NULL) AS undated_lines,
       count(*) FILTER (WHERE k.client_fx_rate IS NULL OR isnan(k.client_fx_rate)) AS rateless_lines,
       count(*) FILTER (WHERE k.client_fx_rate = 0) AS zero_rate_lines,
       count(*) FILTER (WHERE k.s_amount_s_fx IS NULL OR isnan(k.s_amount_s_fx)) AS amountless_lines,
       count(*) FILTER (WHERE k.s_amount_s_fx <= 0) AS nonpositive_amount_lines
FROM kept k LEFT JOIN extract_files f ON k.source_file = f.file_name
GROUP BY 1, 2, 3
