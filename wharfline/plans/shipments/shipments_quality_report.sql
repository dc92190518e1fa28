WITH passed AS (
    SELECT count(*) AS all_rows,
           count(shipment_id) AS has_id,
           count(source_city || destination_city) AS has_route,
           count(*) FILTER (regexp_full_match(order_id, 'ORD[0-9]+')) AS whole_order_id,
           count(*) FILTER (shipment_status IN ('BOOKED', 'IN_TRANSIT', 'DELAYED', 'DELIVERED', 'RETURNED', 'CANCELLED'))
               AS known_status,
           count(*) FILTER (isfinite(shipment_weight_kg) AND shipment_weight_kg > 0) AS real_weight,
           count(*) FILTER (shipment_cost > 0) AS positive_cost,
           count(shipment_date) AS readable_date
    FROM {{described_shipments}}
)
SELECT rule, passed_rows, all_rows - passed_rows AS failed_rows
FROM (UNPIVOT passed ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME rule VALUE passed_rows)
