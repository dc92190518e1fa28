WITH exports AS (
    SELECT drugname, export_no, count(*) AS reviews, avg(rating) AS mean
    FROM (SELECT DISTINCT * FROM drug_reviews) GROUP BY 1, 2
)
SELECT coalesce(earlier.drugname, later.drugname) AS drugname,
       coalesce(earlier.reviews, 0) AS reviews_before, coalesce(later.reviews, 0) AS reviews_after,
       earlier.mean AS avg_rating_before, later.mean AS avg_rating_after, later.mean - earlier.mean AS rating_shift
FROM (FROM exports WHERE export_no = 1) AS earlier
FULL JOIN (FROM exports WHERE export_no = 2) AS later ON earlier.drugname IS NOT DISTINCT FROM later.drugname
