WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, user_id FROM silver_history WHERE session_id != ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM members AS a JOIN members AS b USING (session_id)
), reached AS (
    SELECT user_id, user_id AS origin FROM silver_history
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_users,
    bool_or(a_converti) OVER (PARTITION BY cluster_id) AS cluster_converted
FROM (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id)
JOIN {{gold_conversion_by_user}} USING (user_id)
