SELECT * EXCLUDE (extract_no), (row_number() OVER newest_first)::INTEGER AS recency,
       row_number() OVER newest_first = 1 AS is_current, lag(updated_at) OVER newest_first AS valid_to
FROM {{crew_incremental_append}}
WINDOW newest_first AS (PARTITION BY shipment_id ORDER BY updated_at DESC NULLS LAST)
