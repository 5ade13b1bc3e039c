-- Each report is the usual one, with a common table expression standing in for one of its input tables.
WITH early_logs AS (
    FROM user_referral_logs WHERE (@time(created_at) >= TIMESTAMP '2024-07-01') IS NOT TRUE
), merged AS @referral_upsert,
first_report AS (
    WITH user_referral_logs AS (FROM early_logs)
    SELECT referral_id, bool_and(is_business_logic_valid) AS was_valid FROM @referral_report GROUP BY ALL
), refreshed AS (
    WITH user_referrals AS (FROM merged) FROM @referral_report
)
SELECT referral_id, referral_details_id, referral_status, transaction_id, updated_at, reward_granted_at,
       num_reward_days, is_business_logic_valid, was_valid
FROM refreshed LEFT JOIN first_report USING (referral_id)
