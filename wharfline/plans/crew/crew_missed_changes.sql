SELECT source.* EXCLUDE (extract_no), if(copied.shipment_id IS NULL, 'missing', 'stale') AS problem
FROM crew_extracts source
LEFT JOIN {{crew_version_history}} copied ON copied.shipment_id = source.shipment_id AND copied.is_current
WHERE source.extract_no = (SELECT max(extract_no) FROM crew_extracts)
  AND (source.shipment_id, source.first_name, source.last_name, source.age, source.role, source.updated_at)
      IS DISTINCT FROM
      (copied.shipment_id, copied.first_name, copied.last_name, copied.age, copied.role, copied.updated_at)
