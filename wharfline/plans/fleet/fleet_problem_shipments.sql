SELECT shipment_id, order_id, shipment_status, upper(source_city) AS source_city, shipment_date, shipment_cost,
       chr(8377) || if(shipment_cost < 0, '-', '') || format('{:,}', trunc(abs(shipment_cost))::BIGINT)
           || right(shipment_cost::VARCHAR, 3) AS formatted_cost,
       is_high_value, is_weekend
FROM {{fleet_silver_shipments}}
WHERE shipment_status IN ('DELAYED', 'RETURNED')
