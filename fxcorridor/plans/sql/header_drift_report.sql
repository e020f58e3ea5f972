-- Files whose header differs from the standard layout.
WITH std AS (SELECT ['txn_id', 'datecreated', 'dateprocessed', 'status', 's_fx', 's_amount_s_fx', 'r_fx', 'r_amount_r_fx', 'client_fx_rate', 's_fx_to_usd', 'r_fx_to_usd', 's_amount_usd', 'r_amount_usd', 'sender_id', 'channel', 'narration'] AS cols)
SELECT f.file_name,
       list_filter(std.cols, lambda x: NOT list_contains(f.header, x)) AS missing_columns,
       list_filter(f.header, lambda x: NOT list_contains(std.cols, x)) AS extra_columns,
       list_filter(f.header, lambda x: list_contains(std.cols, x))
         <> list_filter(std.cols, lambda x: list_contains(f.header, x)) AS reordered
FROM extract_files f, std
WHERE f.header <> std.cols
