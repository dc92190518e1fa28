WITH batches AS (
    SELECT coalesce(quarter(txn_date), 0)::INTEGER AS batch_no, count(*) AS offered_rows,
           count(*) FILTER (amt IS NULL OR isnan(amt) OR amt <= 0) AS violating_rows
    FROM {{dated_purchases}} GROUP BY 1
)
SELECT *, violating_rows = 0 AS accepted,
       (sum(if(violating_rows = 0, offered_rows, 0)) OVER (ORDER BY batch_no))::BIGINT AS table_rows
FROM batches
