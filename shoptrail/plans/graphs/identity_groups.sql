WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, session_id FROM event_history
    WHERE session_id <> '' AND user_id NOT IN ('', 'u_1000000')
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS other_id
    FROM members AS one JOIN members AS other USING (session_id)
), reached AS (
    SELECT DISTINCT user_id, user_id AS other_id FROM event_history
    UNION
    SELECT reached.user_id, links.other_id
    FROM reached JOIN links ON links.user_id = reached.other_id
)
SELECT user_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
