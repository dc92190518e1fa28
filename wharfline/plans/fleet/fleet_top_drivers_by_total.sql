WITH trips AS (
    SELECT DISTINCT origin_hub_city, staff_full_name, shipment_id
    FROM {{fleet_silver_staff}}
    WHERE role = 'driver' AND origin_hub_city IS NOT NULL AND staff_full_name IS NOT NULL
)
SELECT origin_hub_city, staff_full_name, sum(shipment_cost)::DECIMAL(28, 2) AS total_cost,
       (dense_rank() OVER (PARTITION BY origin_hub_city ORDER BY sum(shipment_cost) DESC))::INTEGER AS cost_rank
FROM trips JOIN {{fleet_silver_shipments}} USING (shipment_id)
WHERE shipment_cost IS NOT NULL
GROUP BY origin_hub_city, staff_full_name
QUALIFY cost_rank <= 3
