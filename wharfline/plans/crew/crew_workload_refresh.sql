SELECT extract_no, lower(role) AS role, count(DISTINCT crew.shipment_id) AS contacts,
       count(*) - count(silver.shipment_id) AS unmatched_contacts, count(silver.shipment_id) AS shipment_count,
       sum(shipment_cost)::DECIMAL(28, 2) AS total_cost
FROM crew_extracts AS crew LEFT JOIN {{fleet_silver_shipments}} AS silver ON silver.shipment_id = crew.shipment_id
GROUP BY 1, 2
