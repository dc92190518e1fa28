WITH supply AS (
    SELECT origin_hub_city, count(DISTINCT staff_full_name) AS drivers
    FROM {{fleet_silver_staff}} WHERE role = 'driver' AND staff_full_name IS NOT NULL GROUP BY ALL
), demand AS (
    SELECT source_city, count(*) AS pending_shipments
    FROM {{fleet_silver_shipments}} WHERE upper(shipment_status) <> 'DELIVERED' GROUP BY ALL
)
SELECT origin_hub_city, source_city, drivers, pending_shipments, drivers * pending_shipments AS possible_assignments
FROM supply, demand
