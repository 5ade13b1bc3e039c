SELECT referral_id, reward_value, transaction_status, paid_without_reward
FROM @without(ruled_rows, user_referral_statuses)
