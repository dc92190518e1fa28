SELECT 'version' AS read_as, 0 AS version, uniqueid, rating FROM {{current_reviews}}
UNION ALL SELECT 'timestamp', 1, uniqueid, rating FROM {{penalised_reviews}}
UNION ALL SELECT 'latest', 2, uniqueid, rating FROM {{reviews_update_delete}}
