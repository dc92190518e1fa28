SELECT *, (dense_rank() OVER (PARTITION BY origin_hub_city ORDER BY shipment_cost DESC NULLS LAST))::INTEGER AS cost_rank
FROM {{fleet_gold_core}}
QUALIFY cost_rank <= 3
