SELECT referral_id, reward_value, transaction_id, reward_without_transaction
FROM @without(ruled_rows, paid_transactions, user_referral_statuses)
