SELECT count(*) AS users, count(*) FILTER (a_converti) AS converted_users,
    10000 * converted_users // nullif(users, 0) / 100 AS rate_truncated,
    (20000 * converted_users + users) // nullif(2 * users, 0) / 100 AS rate_rounded
FROM {{gold_conversion_by_user}}
