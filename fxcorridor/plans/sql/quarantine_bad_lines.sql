-- Lines that fail validation, with their reasons.
WITH
-- include: kept_lines
,
-- include: reasons
SELECT txn_id, source_file, reasons FROM reasoned WHERE len(reasons) > 0
