SELECT referral_id, referrer_id, r.transaction_id, @present(source_transaction_id) AS source_transaction_id,
       CASE WHEN n.transaction_id IS NULL THEN 'cited' WHEN c.transaction_id IS NULL THEN 'named' ELSE 'both' END
           AS refunded_payment,
       greatest(c.refunded_at, n.refunded_at) AS refunded_at,
       reward_granted_at
FROM @typed_referrals r
JOIN @latest_referral_log ON nullif(user_referral_id, 'null') = referral_id
LEFT JOIN @standing_refunds c ON c.transaction_id = source_transaction_id
LEFT JOIN @standing_refunds n ON n.transaction_id = r.transaction_id
WHERE is_reward_granted AND coalesce(c.transaction_id, n.transaction_id) IS NOT NULL
