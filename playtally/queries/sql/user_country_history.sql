-- uses: country_states
WITH moves AS (
    SELECT *
    FROM country_states
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY user_id ORDER BY since)
), periods AS (
    SELECT *, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS valid_to FROM moves
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY since)::INT AS version, country,
       if(isfinite(since), since, NULL) AS valid_from, valid_to
FROM periods
WHERE country IS NOT NULL
