-- Each raw staff id or age that stands for an integer, with that integer. In words, every word counts its own
-- value, times 100 if 'hundred' follows it, times the next scale word.
WITH texts AS (
    SELECT DISTINCT unnest([shipment_id, age]) AS text FROM {{fleet_bronze_load}}
), vocabulary AS (
    SELECT unnest(string_split(
               'zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen '
               || 'sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety '
               || 'hundred thousand million billion', ' ')) AS word,
           unnest(range(20) || range(20, 101, 10) || [1000, 1000000, 1000000000]) AS worth
), phrases AS (
    SELECT text, [w FOR w IN regexp_split_to_array(lower(trim(text, ' ')), '[ -]+') IF w <> 'and'] AS words FROM texts
), words AS (
    SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM phrases
), terms AS (
    SELECT text, worth,
           first(CASE WHEN worth >= 100 THEN worth END IGNORE NULLS) OVER later AS next_factor,
           first(CASE WHEN worth >= 1000 THEN worth END IGNORE NULLS) OVER later AS next_scale
    FROM words LEFT JOIN vocabulary USING (word)
    WINDOW later AS (PARTITION BY text ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT text, sum(worth * if(next_factor = 100, 100, 1) * coalesce(next_scale, 1)) FILTER (worth < 100)::BIGINT AS number
FROM terms GROUP BY text HAVING count(worth) = count(*)
UNION ALL
SELECT text, try_cast(text AS BIGINT) FROM texts WHERE regexp_full_match(text, ' *[+-]?[0-9]+ *')
