WITH pairs AS (
    SELECT array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(hub_location, ' ')], ' ') AS origin_hub_city,
           staff_modern.vehicle_type, shipment_cost
    FROM staff_modern JOIN {{fleet_silver_shipments}} USING (shipment_id)
)
SELECT grouping(origin_hub_city, vehicle_type)::INTEGER AS level, origin_hub_city, vehicle_type,
       sum(shipment_cost)::DECIMAL(28, 2) AS total_cost
FROM pairs
GROUP BY CUBE (origin_hub_city, vehicle_type) HAVING count(*) > 0
