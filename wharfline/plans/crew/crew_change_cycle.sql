WITH numbers AS (
    SELECT extract_no, lag(extract_no) OVER in_order AS previous_no, lead(extract_no) OVER in_order AS next_no
    FROM (SELECT DISTINCT extract_no FROM crew_extracts) WINDOW in_order AS (ORDER BY extract_no)
), contacts AS (
    SELECT *, to_json((first_name, last_name, age, role)) AS compared FROM crew_extracts JOIN numbers USING (extract_no)
), openings AS (
    SELECT * FROM contacts AS this ANTI JOIN contacts AS earlier
        ON earlier.shipment_id = this.shipment_id AND earlier.extract_no = this.previous_no
           AND earlier.compared = this.compared
), closings AS (
    SELECT this.shipment_id, this.next_no AS to_extract, if(later.shipment_id IS NULL, 'delete', 'update') AS closed_by
    FROM contacts AS this
    LEFT JOIN contacts AS later ON later.shipment_id = this.shipment_id AND later.extract_no = this.next_no
    WHERE this.next_no IS NOT NULL AND later.compared IS DISTINCT FROM this.compared
)
SELECT openings.shipment_id, first_name, last_name, age, role, extract_no AS from_extract, to_extract, closed_by,
       to_extract IS NULL AS is_active
FROM openings ASOF LEFT JOIN closings ON closings.shipment_id = openings.shipment_id AND extract_no < to_extract
