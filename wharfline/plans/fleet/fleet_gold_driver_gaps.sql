WITH trips AS (
    SELECT DISTINCT staff_full_name, masked_staff_name, origin_hub_city, shipment_id, shipment_date
    FROM {{masked_staff}} JOIN {{fleet_silver_shipments}} USING (shipment_id)
    WHERE role = 'driver' AND staff_full_name IS NOT NULL AND shipment_date IS NOT NULL
)
SELECT masked_staff_name, origin_hub_city, shipment_id, shipment_date,
       (shipment_date - lag(shipment_date) OVER person)::INTEGER AS days_since_previous
FROM trips
WINDOW person AS (PARTITION BY staff_full_name, origin_hub_city ORDER BY shipment_date, shipment_id)
