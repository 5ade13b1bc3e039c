SELECT referrer_id,
       count(*) AS referral_count,
       count(DISTINCT referee_id) AS referee_count,
       count(*) FILTER (status_id IN @successful_statuses) AS success_count,
       count(*) FILTER (transaction_id IN (SELECT transaction_id FROM @typed_payments WHERE is_paid)) AS paid_count,
       count(*) FILTER (referral_id IN (SELECT user_referral_id FROM @typed_logs WHERE is_reward_granted))
           AS granted_count,
       min(referral_at) AS first_at,
       max(referral_at) AS last_at,
       count(DISTINCT referral_at::DATE) AS active_days
FROM @typed_referrals
WHERE referrer_id IS NOT NULL
GROUP BY referrer_id
