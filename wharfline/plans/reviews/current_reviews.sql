-- Each review as its latest export has it.
SELECT * EXCLUDE (export_no) FROM drug_reviews
QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY export_no DESC) = 1
