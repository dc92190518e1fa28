SELECT (row_number() OVER priority)::INTEGER AS position, shipment_id, shipment_date, route_lane, shipment_cost
FROM {{fleet_silver_shipments}}
WHERE shipment_status = 'DELAYED'
WINDOW priority AS (
    ORDER BY shipment_cost DESC NULLS LAST, shipment_id NULLS LAST, shipment_date NULLS LAST, route_lane NULLS LAST)
ORDER BY 1 LIMIT 10
