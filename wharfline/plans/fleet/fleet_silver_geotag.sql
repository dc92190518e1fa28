SELECT DISTINCT
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(city_name, ' ')], ' ') AS city_name,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(country, ' ')], ' ') AS country,
       latitude, longitude
FROM city_master
