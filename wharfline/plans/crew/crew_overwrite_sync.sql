-- A key was last inserted by the first extract of its unbroken run up to the final one.
WITH runs AS (
    SELECT *, dense_rank() OVER (ORDER BY extract_no DESC) AS from_end
    FROM crew_extracts
    QUALIFY from_end = row_number() OVER (PARTITION BY shipment_id ORDER BY extract_no DESC)
)
SELECT * EXCLUDE (extract_no, from_end), min(extract_no) OVER (PARTITION BY shipment_id) AS inserted_in
FROM runs
QUALIFY from_end = 1
