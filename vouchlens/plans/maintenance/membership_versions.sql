WITH snapshots AS (
    SELECT user_id, id,
           {name: @present(name), phone_number: @present(phone_number), homeclub: @present(homeclub),
            timezone_homeclub: @present(timezone_homeclub), expiry_date: @time(membership_expired_date)::DATE,
            is_deleted: @flag(is_deleted)} AS tracked
    FROM user_logs
    WHERE @present(user_id) IS NOT NULL
), changes AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY id) AS is_change
    FROM snapshots
), numbered AS (
    SELECT *, (sum(is_change::INTEGER) OVER (PARTITION BY user_id ORDER BY id))::INTEGER AS version_no FROM changes
), versions AS (
    SELECT user_id, version_no, tracked, min(id) AS from_id, count(*) AS snapshot_count FROM numbered GROUP BY ALL
)
SELECT user_id, version_no, from_id, lead(from_id) OVER (PARTITION BY user_id ORDER BY version_no) AS to_id,
       snapshot_count, to_id IS NULL AS is_current, tracked.*
FROM versions
