SELECT referral_id, nullif(referrer_id, '') AS referrer_id,
       CASE WHEN bool_or(reward_without_success) THEN 'reward_without_success'
            WHEN bool_or(reward_without_transaction) THEN 'reward_without_transaction'
            WHEN bool_or(paid_without_reward) THEN 'paid_without_reward'
            WHEN bool_or(success_without_reward) THEN 'success_without_reward'
            WHEN bool_or(transaction_before_referral) THEN 'transaction_before_referral'
            ELSE 'no_valid_rule' END AS reason,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows
FROM @referral_rule_flags JOIN user_referrals USING (referral_id)
GROUP BY 1, 2
HAVING invalid_rows > 0
