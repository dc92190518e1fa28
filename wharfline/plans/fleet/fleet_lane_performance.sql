WITH marked AS (
    SELECT *, if(lower(shipment_status) IN ('delayed', 'returned'), 1, 0) AS problem FROM {{fleet_silver_shipments}}
)
SELECT source_city, destination_city, shipment_year, count(*) AS shipment_count,
       sum(problem)::BIGINT AS problem_count, avg(problem) AS problem_share,
       count(*) FILTER (is_weekend) AS weekend_count,
       sum(shipment_cost)::DECIMAL(28, 2) AS total_cost, sum(tax_amount)::DECIMAL(28, 2) AS total_tax
FROM marked GROUP BY ALL
