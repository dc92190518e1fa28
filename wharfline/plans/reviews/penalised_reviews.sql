-- The current reviews after those that nobody found useful have lost a point.
SELECT * REPLACE (if(usefulcount = 0, rating - 1, rating) AS rating) FROM {{current_reviews}}
