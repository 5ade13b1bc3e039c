WITH payments AS @typed_payments
SELECT id AS log_id, user_referral_id, source_transaction_id,
       CASE WHEN r.referral_id IS NULL THEN 'unknown_referral'
            WHEN source_transaction_id IS NULL THEN 'no_source'
            WHEN source_transaction_id IS DISTINCT FROM r.transaction_id THEN 'other_transaction'
            WHEN NOT EXISTS (FROM payments p WHERE p.transaction_id = source_transaction_id) THEN 'unknown_payment'
            WHEN NOT EXISTS (FROM payments p WHERE p.transaction_id = source_transaction_id AND is_paid)
                THEN 'not_paid'
            WHEN created_at < (SELECT min(transaction_at) FROM payments p
                               WHERE p.transaction_id = source_transaction_id AND is_paid) THEN 'before_payment'
            ELSE 'ok' END AS finding
FROM @typed_logs LEFT JOIN user_referrals r ON r.referral_id = user_referral_id
WHERE is_reward_granted
