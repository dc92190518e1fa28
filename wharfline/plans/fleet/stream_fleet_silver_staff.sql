SELECT * FROM {{fleet_silver_staff}}
