WITH drivers AS (
    SELECT *, count(*) OVER (PARTITION BY uid) AS fetched
    FROM {{stream_api_registrations}} JOIN landing_files USING (file_path)
    WHERE uid != ''
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT make_timestamp(epoch_us(user_registered_ts))::DATE AS signup_date, user_location, count(*) AS drivers,
       sum(fetched)::BIGINT AS responses
FROM drivers
GROUP BY 1, 2
