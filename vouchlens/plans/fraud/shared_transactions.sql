SELECT transaction_id,
       count(*) AS referral_count,
       count(DISTINCT referrer_id) AS referrer_count,
       count(*) FILTER (is_rewarded) AS rewarded_count,
       first(referral_id ORDER BY referral_at NULLS LAST, referral_id) AS first_referral_id,
       transaction_id IN (SELECT transaction_id FROM @typed_payments WHERE is_paid) IS TRUE AS is_paid
FROM @typed_referrals
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
