WITH born AS (
    SELECT eid,
           CASE WHEN regexp_full_match(dob, '\d{8}')
                THEN try_cast(concat_ws('-', dob[3:6], dob[1:2], dob[7:8]) AS DATE) END AS birth_date
    FROM employees
)
SELECT *, strftime(birth_date, '%b/%d/%Y') AS birth_text, strftime(birth_date, '%Y%m%d')::INTEGER AS birth_key FROM born
