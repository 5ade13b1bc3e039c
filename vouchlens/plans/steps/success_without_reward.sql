SELECT referral_id, reward_value, referral_status, success_without_reward
FROM @without(ruled_rows, paid_transactions)
