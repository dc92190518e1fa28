SELECT shipment_id, masked_staff_name, role, age, origin_hub_city,
       (CASE WHEN role = 'driver' AND age > 50 THEN 0.15
             WHEN role = 'driver' AND age < 30 THEN 0.05
             ELSE 0 END)::DECIMAL(10, 2) AS projected_bonus
FROM {{masked_staff}}
