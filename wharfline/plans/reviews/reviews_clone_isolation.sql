WITH loaded AS {{current_reviews}}
SELECT 'parent' AS table_name, uniqueid, rating, review_date FROM loaded
WHERE (review_date > DATE '2012-02-28') IS NOT TRUE
UNION ALL SELECT 'full', uniqueid, rating, review_date FROM loaded
UNION ALL SELECT 'shallow', uniqueid, rating, review_date FROM {{penalised_reviews}}
