SELECT source_city, sum(shipment_cost)::DECIMAL(28, 2) AS total_cost, count(shipment_id) AS total_shipments,
       avg(shipment_weight_kg) FILTER (isfinite(shipment_weight_kg)) AS avg_weight
FROM {{described_shipments}}
GROUP BY source_city
