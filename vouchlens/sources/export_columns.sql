-- The columns of the seven tables, with what their text means.
SELECT table_name, column_name,
       CASE WHEN data_type = 'BIGINT' THEN 'serial'
            WHEN column_name LIKE '%\_at' ESCAPE '\' OR column_name = 'membership_expired_date' THEN 'time'
            WHEN column_name IN ('is_reward_granted', 'is_deleted') THEN 'flag'
            WHEN column_name IN ('id', 'referral_reward_id', 'user_referral_status_id', 'reward_value',
                                 'reward_type') THEN 'integer'
            ELSE 'text' END AS kind
FROM information_schema.columns
WHERE table_name IN ('user_referrals', 'user_referral_logs', 'user_logs', 'lead_logs', 'paid_transactions',
                     'user_referral_statuses', 'referral_rewards')
