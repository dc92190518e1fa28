SELECT upper(vehicle_type) AS vehicle_type, count(*) AS shipment_count,
       sum(shipment_weight_kg) FILTER (isfinite(shipment_weight_kg)) AS total_weight
FROM shipments
GROUP BY 1
