SELECT * FROM {{fleet_gold_wide}} WHERE origin_hub_city = 'New York'
