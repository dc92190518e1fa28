SELECT shipment_id, masked_staff_name, role, origin_hub_city, shipment_cost, shipment_year, shipment_month,
       route_segment, cost_per_kg, tax_amount
FROM {{masked_staff}} JOIN {{fleet_silver_shipments}} USING (shipment_id)
