SELECT * FROM {{penalised_reviews}} WHERE (review_date > DATE '2012-02-28') IS NOT TRUE
