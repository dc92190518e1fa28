WITH legacy AS (SELECT shipment_id FROM staff_legacy WHERE shipment_id IS NOT NULL),
     modern AS (SELECT shipment_id::VARCHAR AS shipment_id FROM staff_modern WHERE shipment_id IS NOT NULL)
SELECT shipment_id, 'both' AS found_in FROM (FROM legacy INTERSECT FROM modern)
UNION ALL SELECT shipment_id, 'legacy_only' FROM (FROM legacy EXCEPT FROM modern)
UNION ALL SELECT shipment_id, 'modern_only' FROM (FROM modern EXCEPT FROM legacy)
