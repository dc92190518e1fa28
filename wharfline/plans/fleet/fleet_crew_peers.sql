WITH staff AS {{fleet_silver_staff}}
SELECT origin_hub_city, a.staff_full_name AS name_a, b.staff_full_name AS name_b,
       count(DISTINCT shipment_id) AS shared_shipments
FROM staff AS a JOIN staff AS b USING (origin_hub_city, shipment_id)
WHERE a.staff_full_name < b.staff_full_name
GROUP BY ALL
