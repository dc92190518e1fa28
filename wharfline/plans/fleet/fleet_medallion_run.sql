SELECT 'bronze' AS layer, 'staff' AS dataset, count(*) AS row_count FROM {{fleet_bronze_load}}
UNION ALL SELECT 'bronze', 'geotag', count(*) FROM city_master
UNION ALL SELECT 'bronze', 'shipments', count(*) FROM shipments
UNION ALL SELECT 'silver', 'staff', count(*) FROM {{fleet_silver_staff}}
UNION ALL SELECT 'silver', 'geotag', count(*) FROM {{fleet_silver_geotag}}
UNION ALL SELECT 'silver', 'shipments', count(*) FROM {{fleet_silver_shipments}}
UNION ALL SELECT 'gold', 'core', count(*) FROM {{fleet_gold_core}}
UNION ALL SELECT 'gold', 'wide', count(*) FROM {{fleet_gold_wide}}
UNION ALL SELECT 'gold', 'top_three', count(*) FROM {{fleet_gold_top_three}}
UNION ALL SELECT 'gold', 'driver_gaps', count(*) FROM {{fleet_gold_driver_gaps}}
UNION ALL SELECT 'gold', 'hub_costs', count(*) FROM {{fleet_gold_hub_costs}}
