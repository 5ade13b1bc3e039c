-- Distinct reward logs, typed, with missing values as null.
SELECT DISTINCT id,
       @present(user_referral_id) AS user_referral_id,
       @present(source_transaction_id) AS source_transaction_id,
       @time(created_at) AS created_at,
       @flag(is_reward_granted) AS is_reward_granted
FROM user_referral_logs
