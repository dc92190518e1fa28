SELECT origin_hub_city, grouping(origin_hub_city) = 1 AS is_total, sum(shipment_cost)::DECIMAL(28, 2) AS total_cost
FROM {{fleet_gold_core}}
GROUP BY ROLLUP (origin_hub_city) HAVING count(*) > 0
