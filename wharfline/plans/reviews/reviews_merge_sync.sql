WITH stored AS (SELECT DISTINCT * FROM drug_reviews WHERE export_no = 1 AND rating <= 8),
     offered AS (SELECT DISTINCT * FROM drug_reviews WHERE export_no = 2)
SELECT offered.uniqueid, offered.drugname, offered.condition_name,
       if(stored.uniqueid IS NULL, offered.rating, stored.rating) AS rating,
       if(stored.uniqueid IS NULL, offered.review_date, stored.review_date) AS review_date,
       offered.usefulcount
FROM offered LEFT JOIN stored ON stored.uniqueid = offered.uniqueid
