WITH periods AS (
    SELECT shipment_year, shipment_month, count(*) AS shipment_count, sum(shipment_cost)::DECIMAL(28, 2) AS total_cost
    FROM {{fleet_silver_shipments}} WHERE shipment_date IS NOT NULL
    GROUP BY GROUPING SETS ((shipment_year, shipment_month), (shipment_year))
)
SELECT this.*,
       (this.shipment_count - earlier.shipment_count) / earlier.shipment_count AS count_growth,
       if(earlier.total_cost > 0, (this.total_cost - earlier.total_cost)::DOUBLE / earlier.total_cost::DOUBLE, NULL)
           AS cost_growth,
       this.shipment_month IS NOT NULL AND this.shipment_count = (
           SELECT max(shipment_count) FROM periods
           WHERE shipment_year = this.shipment_year AND shipment_month IS NOT NULL
       ) AS is_peak
FROM periods AS this
LEFT JOIN periods AS earlier
    ON earlier.shipment_year = this.shipment_year - 1
       AND earlier.shipment_month IS NOT DISTINCT FROM this.shipment_month
