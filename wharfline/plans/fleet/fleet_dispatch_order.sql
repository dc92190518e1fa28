SELECT row_number() OVER priority AS position, shipment_id, shipment_date, shipment_cost
FROM {{fleet_silver_shipments}}
WINDOW priority AS (ORDER BY shipment_cost DESC NULLS LAST, shipment_date NULLS FIRST, shipment_id NULLS FIRST)
