SELECT category, gender, count(*) AS transaction_count,
       (row_number() OVER (ORDER BY category NULLS FIRST, count(*) DESC, gender NULLS FIRST))::INTEGER AS position
FROM {{customer_sales}}
GROUP BY category, gender
