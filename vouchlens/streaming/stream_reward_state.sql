SELECT user_referral_id, id AS referral_log_id, created_at AS logged_at, is_reward_granted,
       min(created_at) FILTER (is_reward_granted) OVER (PARTITION BY user_referral_id) AS first_granted_at
FROM @typed_logs
WHERE user_referral_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_referral_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
