SELECT *, (abs(latitude) < 90) IS TRUE AS valid_latitude FROM {{fleet_silver_geotag}}
