WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_referral_id ORDER BY created_at, id) AS gap
    FROM @typed_logs
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_referral_id ORDER BY created_at, id) AS session_no
    FROM gaps
)
SELECT user_referral_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS log_count,
       count(*) FILTER (is_reward_granted) AS grant_count
FROM numbered
GROUP BY user_referral_id, session_no
