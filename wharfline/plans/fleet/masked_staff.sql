-- Silver staff with the masked form of each name.
SELECT *,
       if(length(staff_full_name) < 3, staff_full_name, staff_full_name[1:2] || '****' || staff_full_name[-1])
           AS masked_staff_name
FROM {{fleet_silver_staff}}
