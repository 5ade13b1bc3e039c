SELECT referral_id, reward_value IS NULL AS lacks_reward, transaction_id IS NOT NULL AS names_transaction
FROM @without(enrich_referrals, paid_transactions, user_referral_statuses)
