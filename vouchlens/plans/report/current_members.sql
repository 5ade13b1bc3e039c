-- Each member's snapshot with the furthest local expiry, with the readable zone and the expiry's instant.
SELECT user_id,
       id AS user_log_id,
       nullif(name, '') AS name,
       nullif(phone_number, '') AS phone_number,
       nullif(homeclub, '') AS homeclub,
       nullif(timezone_homeclub, '') AS timezone_homeclub,
       @local(instant, zone_name) AS membership_expired_date,
       @flag(is_deleted) AS is_deleted,
       zone_name,
       instant
FROM (SELECT *, @time(membership_expired_date) AS instant, @zone(timezone_homeclub) AS zone_name FROM user_logs)
WHERE user_id != ''
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY @local(instant, zone_name) DESC NULLS LAST, id DESC) = 1
