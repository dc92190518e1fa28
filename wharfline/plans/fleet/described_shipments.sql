-- Every shipment with its silver columns. The unit cost is worked out in whole numbers, to be exact.
WITH typed AS (
    SELECT * REPLACE (
        try_cast(shipment_cost::VARCHAR AS DECIMAL(18, 2)) AS shipment_cost,
        try_cast(CASE WHEN regexp_full_match(shipment_date, '\d\d-\d\d-\d\d') THEN '20' || shipment_date
                      WHEN regexp_full_match(shipment_date, '\d{4}-\d\d-\d\d') THEN shipment_date
                 END AS DATE) AS shipment_date),
        replace(try_cast(shipment_weight_kg::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '.', '')::HUGEINT AS scaled_weight
    FROM shipments
), divided AS (
    SELECT *, (shipment_cost::DECIMAL(38, 2) * 200)::HUGEINT * 1000000000000000000 // nullif(scaled_weight, 0) AS halves
    FROM typed
)
SELECT * EXCLUDE (scaled_weight, halves),
       'Logistics' AS domain,
       concat_ws('-', source_city, destination_city) AS route_segment,
       concat_ws('->', source_city, destination_city) AS route_lane,
       concat_ws('_', vehicle_type, shipment_id) AS vehicle_identifier,
       year(shipment_date)::INTEGER AS shipment_year,
       month(shipment_date)::INTEGER AS shipment_month,
       day(shipment_date)::INTEGER AS ship_day,
       isodow(shipment_date) >= 6 AS is_weekend,
       shipment_status IN ('IN_TRANSIT', 'DELIVERED') AS is_expedited,
       shipment_cost > 50000 AS is_high_value,
       try_cast(try_cast((halves + sign(halves)) // 2 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2)) AS cost_per_kg,
       round(shipment_cost::DECIMAL(30, 2) * 0.18, 2)::DECIMAL(18, 2) AS tax_amount,
       (DATE '2026-01-01' - shipment_date)::INTEGER AS days_since_shipment,
       order_id[1:3] AS order_prefix,
       order_id[4:13] AS order_sequence
FROM divided
