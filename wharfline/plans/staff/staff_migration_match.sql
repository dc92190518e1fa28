SELECT legacy.*, coalesce(modern_rows, 0) AS modern_rows
FROM (SELECT first_name, last_name, role, count(*) AS legacy_rows FROM staff_legacy GROUP BY ALL) AS legacy
LEFT JOIN (SELECT first_name, last_name, role, count(*) AS modern_rows FROM staff_modern GROUP BY ALL) AS modern
    ON legacy.first_name IS NOT DISTINCT FROM modern.first_name
    AND legacy.last_name IS NOT DISTINCT FROM modern.last_name
    AND legacy.role IS NOT DISTINCT FROM modern.role
