WITH logs AS (
    SELECT *, lag(is_reward_granted) OVER (PARTITION BY user_referral_id ORDER BY created_at, id) AS was_granted
    FROM @typed_logs
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL AND is_reward_granted IS NOT NULL
)
SELECT user_referral_id,
       count(*) FILTER (is_reward_granted) AS grant_count,
       count(*) FILTER (was_granted AND NOT is_reward_granted) AS reversal_count,
       min(created_at) FILTER (is_reward_granted) AS first_granted_at,
       max(created_at) FILTER (is_reward_granted) AS last_granted_at,
       last(is_reward_granted ORDER BY created_at, id) AS ends_granted
FROM logs
GROUP BY user_referral_id
HAVING grant_count > 1 OR reversal_count > 0
