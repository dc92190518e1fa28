SELECT * FROM {{crew_incremental_append}}
WHERE shipment_id IN (SELECT shipment_id FROM crew_extracts QUALIFY extract_no = max(extract_no) OVER ())
