SELECT referral_id, referral_at, transaction_at,
       date_trunc('month', referral_at) = date_trunc('month', transaction_at) AS same_month
FROM @without(enrich_referrals, user_referral_statuses, referral_rewards)
