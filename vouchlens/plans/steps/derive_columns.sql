SELECT referral_id, referral_source, referral_source_category, referee_name
FROM @without(enrich_referrals, paid_transactions, user_referral_statuses, referral_rewards)
