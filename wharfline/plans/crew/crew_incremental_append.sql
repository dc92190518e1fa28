-- The mark before a load is the newest time in any earlier extract, since a row that new is always loaded.
WITH marks AS (
    SELECT extract_no, row_number() OVER earlier = 1 AS is_first, max(max(updated_at)) OVER earlier AS mark
    FROM crew_extracts GROUP BY extract_no
    WINDOW earlier AS (ORDER BY extract_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT crew_extracts.* FROM crew_extracts JOIN marks USING (extract_no)
WHERE is_first OR updated_at > coalesce(mark, TIMESTAMPTZ '1970-01-01 00:00:00+00')
