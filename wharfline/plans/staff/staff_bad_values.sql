SELECT data_source, shipment_id, first_name, last_name, age, role,
       regexp_full_match(shipment_id, '[0-9]+') IS FALSE AS bad_id,
       regexp_full_match(age, '[0-9]+') IS FALSE AS bad_age
FROM {{fleet_bronze_load}}
WHERE bad_id OR bad_age
