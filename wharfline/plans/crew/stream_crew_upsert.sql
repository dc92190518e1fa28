SELECT * FROM crew_extracts
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC NULLS LAST, extract_no DESC) = 1
