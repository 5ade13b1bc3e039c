SELECT user_referral_id,
       id AS referral_log_id,
       nullif(source_transaction_id, '') AS source_transaction_id,
       @time(created_at) AS reward_granted_at,
       @flag(is_reward_granted) AS is_reward_granted
FROM user_referral_logs
WHERE user_referral_id != ''
QUALIFY row_number() OVER (PARTITION BY user_referral_id ORDER BY reward_granted_at DESC NULLS LAST, id DESC) = 1
