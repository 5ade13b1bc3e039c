SELECT referral_id, reward_value, referral_status, valid_unrewarded
FROM @without(ruled_rows, paid_transactions)
