SELECT shipment_id, masked_staff_name, role, origin_hub_city, shipment_cost, shipment_year, shipment_month,
       route_segment, cost_per_kg, tax_amount, latitude, longitude, is_expedited, is_weekend, is_high_value,
       order_prefix, order_sequence, ship_day, route_lane
FROM {{masked_staff}}
JOIN {{fleet_silver_geotag}} ON city_name = origin_hub_city
JOIN {{fleet_silver_shipments}} USING (shipment_id)
