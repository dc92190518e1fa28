SELECT unnest([0, 1]) AS version, false AS readable, NULL::BIGINT AS row_count
UNION ALL SELECT 2, true, count(*) FROM {{reviews_update_delete}}
UNION ALL SELECT 3, true, count(*) FROM {{penalised_reviews}}
