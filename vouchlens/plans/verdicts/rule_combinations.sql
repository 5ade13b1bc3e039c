WITH fired AS (
    SELECT referral_id, is_business_logic_valid, coalesce(nullif(concat_ws(',',
        CASE WHEN paid_without_reward THEN 'paid_without_reward' END,
        CASE WHEN reward_without_success THEN 'reward_without_success' END,
        CASE WHEN reward_without_transaction THEN 'reward_without_transaction' END,
        CASE WHEN success_without_reward THEN 'success_without_reward' END,
        CASE WHEN transaction_before_referral THEN 'transaction_before_referral' END,
        CASE WHEN valid_rewarded THEN 'valid_rewarded' END,
        CASE WHEN valid_unrewarded THEN 'valid_unrewarded' END), ''), 'none') AS rules
    FROM @referral_rule_flags
)
SELECT rules, is_business_logic_valid, count(*) AS row_count, count(DISTINCT referral_id) AS referral_count,
       count(*) / sum(count(*)) OVER () AS share
FROM fired
GROUP BY rules, is_business_logic_valid
