SELECT * FROM {{reviews_merge_sync}}
UNION ALL
SELECT DISTINCT * EXCLUDE (export_no) FROM drug_reviews
WHERE export_no = 1 AND rating <= 8 AND uniqueid NOT IN (SELECT uniqueid FROM drug_reviews WHERE export_no = 2)
