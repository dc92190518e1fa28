WITH loaded AS {{current_reviews}},
     penalised AS {{penalised_reviews}},
     withdrawn AS (SELECT count(*) FROM loaded WHERE review_date > DATE '2012-02-28')
SELECT 0 AS version, 'WRITE' AS operation, count(*) AS rows_affected, count(*) AS row_count,
       sum(rating)::BIGINT AS rating_sum
FROM loaded
UNION ALL SELECT 1, 'UPDATE', count(*) FILTER (usefulcount = 0), count(*), sum(rating)::BIGINT FROM penalised
UNION ALL SELECT 2, 'DELETE', (FROM withdrawn), count(*), sum(rating)::BIGINT FROM {{reviews_update_delete}}
UNION ALL SELECT 3, 'RESTORE', (FROM withdrawn), count(*), sum(rating)::BIGINT FROM penalised
