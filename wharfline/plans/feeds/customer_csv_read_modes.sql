WITH parsed AS {{customer_csv_quarantine}}
SELECT 'keep' AS mode, false AS failed, count(*) AS row_count FROM parsed
UNION ALL SELECT 'drop', false, count(*) - count(error_rec) FROM parsed
UNION ALL SELECT 'fail', count(error_rec) > 0, CASE WHEN count(error_rec) = 0 THEN count(*) END FROM parsed
