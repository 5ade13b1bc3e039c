SELECT referral_id, referral_at, transaction_at, transaction_before_referral
FROM @without(ruled_rows, user_referral_statuses, referral_rewards)
