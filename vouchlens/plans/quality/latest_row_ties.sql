WITH history(table_name, key_value, id, instant, zone_name, content) AS (
    SELECT 'user_referral_logs', user_referral_id, id, @time(created_at), 'UTC',
           [source_transaction_id, is_reward_granted]
    FROM user_referral_logs
    UNION
    SELECT 'lead_logs', lead_id, id, @time(created_at), @zone(timezone_location),
           [source_category, preferred_location, timezone_location, current_status]
    FROM lead_logs
    UNION
    SELECT 'user_logs', user_id, id, @time(membership_expired_date), @zone(timezone_homeclub),
           [name, phone_number, homeclub, timezone_homeclub, is_deleted]
    FROM user_logs
), top_rows AS (
    FROM history
    WHERE key_value != ''
    QUALIFY rank() OVER (PARTITION BY table_name, key_value ORDER BY @local(instant, zone_name) DESC NULLS LAST) = 1
)
SELECT table_name, key_value, count(*) AS tied_rows, max(id) AS chosen_id,
       count(DISTINCT list_transform(content, lambda part: coalesce(part, ''))) > 1 AS conflicting
FROM top_rows
GROUP BY table_name, key_value
HAVING count(*) > 1
