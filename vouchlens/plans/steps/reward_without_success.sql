SELECT referral_id, reward_value, referral_status, reward_without_success
FROM @without(ruled_rows, paid_transactions)
