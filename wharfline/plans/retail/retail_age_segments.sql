WITH segments AS (SELECT age_group, sum(revenue)::DECIMAL(28, 2) AS revenue FROM {{customer_sales}} GROUP BY age_group)
SELECT *, (revenue = max(revenue) OVER ()) IS TRUE AS is_best FROM segments
