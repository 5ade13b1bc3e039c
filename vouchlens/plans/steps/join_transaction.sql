SELECT referral_id, nullif(r.transaction_id, '') AS transaction_id,
       transaction_at, transaction_status, transaction_location, transaction_type
FROM user_referrals r LEFT JOIN @conform_payments p ON p.transaction_id = r.transaction_id
