WITH earlier AS (SELECT * EXCLUDE (export_no) FROM drug_reviews WHERE export_no = 1 AND rating <= 8),
     merged AS {{reviews_merge_sync}}
SELECT *, 1::BIGINT AS change FROM (FROM merged EXCEPT FROM earlier)
UNION ALL
SELECT *, -1 FROM (FROM earlier EXCEPT FROM merged)
