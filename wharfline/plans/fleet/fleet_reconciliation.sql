SELECT CASE WHEN is_staff AND is_shipment THEN 'assigned'
            WHEN is_staff THEN 'idle_staff'
            ELSE 'unassigned_shipment' END AS match_status,
       shipment_id, staff_full_name, role, origin_hub_city, order_id, shipment_cost
FROM (SELECT *, true AS is_staff FROM {{fleet_silver_staff}})
FULL JOIN (SELECT *, true AS is_shipment FROM {{fleet_silver_shipments}}) USING (shipment_id)
