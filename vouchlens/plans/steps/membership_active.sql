SELECT referral_id, membership_expired_date,
       membership_expired_date > TIMESTAMP '2024-07-15' AS membership_active
FROM @without(enrich_referrals, paid_transactions, user_referral_statuses, referral_rewards)
