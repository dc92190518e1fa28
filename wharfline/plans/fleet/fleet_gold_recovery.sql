WITH core AS {{fleet_gold_core}}
SELECT 'restored' AS read_as, * FROM core
UNION ALL
SELECT 'damaged', * REPLACE (if(role = 'driver', 0, shipment_cost) AS shipment_cost) FROM core
WHERE origin_hub_city IS NOT NULL
UNION ALL
SELECT 'qa', * REPLACE (if(origin_hub_city = 'New York', 1000, shipment_cost) AS shipment_cost) FROM core
