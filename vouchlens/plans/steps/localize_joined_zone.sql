SELECT referral_id, timezone_homeclub, referral_at, updated_at, reward_granted_at, status_created_at,
       reward_created_at
FROM @without(enrich_referrals, paid_transactions)
