WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT row_no, start, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text
           || ' ' || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text || ' ' || lead(word, 5) OVER text
           || ' ' || lead(word, 6) OVER text || ' ' || lead(word, 7) OVER text AS run
    FROM (SELECT row_no, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts)
    WINDOW text AS (PARTITION BY row_no ORDER BY start)
), repeats AS (
    SELECT row_no, start FROM runs QUALIFY count(run) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT start + step) AS places FROM repeats, range(8) AS steps(step) GROUP BY 1
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(places, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',', if(n_words < 20, 'few_words', NULL),
                     if(100 * n_repeat_words > 30 * n_words, 'repeated_words', NULL),
                     if(5 * n_symbols > n_words, 'symbols', NULL),
                     if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
                     if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL)) AS failed_rules
    FROM texts LEFT JOIN covered USING (row_no)
), hosts AS (
    SELECT source, count(*) AS size, count(*) FILTER (failed_rules != '') AS failures FROM measured GROUP BY 1
), prior AS (
    SELECT avg(failures / size) AS mean, avg(1 / size) AS sampling,
           (var_samp(failures / size) / nullif(mean * (1 - mean), 0) - sampling) / nullif(1 - sampling, 0) AS likeness,
           greatest(1 / greatest(likeness, 1 / 1001) - 1, 2) AS strength
    FROM hosts
), rates AS (
    SELECT source, (failures + mean * strength) / (size + strength) AS rate FROM hosts, prior
)
SELECT measured.* EXCLUDE (source, failed_rules), failed_rules = '' AND rate <= 0.5 AS kept, failed_rules,
       rate AS host_failure_rate, rate > 0.5 AS host_rejected
FROM measured JOIN rates ON rates.source IS NOT DISTINCT FROM measured.source
