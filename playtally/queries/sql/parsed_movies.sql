SELECT *,
       CASE WHEN regexp_full_match(duration,
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(duration) AS DOUBLE) END AS given
FROM movies
