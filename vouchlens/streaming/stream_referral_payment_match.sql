SELECT referral_id, r.transaction_id, referral_at, min(transaction_at) AS paid_at, paid_at IS NOT NULL AS is_matched
FROM @typed_referrals r
LEFT JOIN (FROM @typed_payments WHERE is_paid) p
       ON p.transaction_id = r.transaction_id
      AND transaction_at > referral_at AND transaction_at <= referral_at + INTERVAL 744 HOUR
WHERE r.transaction_id IS NOT NULL AND referral_at IS NOT NULL
GROUP BY referral_id, r.transaction_id, referral_at
