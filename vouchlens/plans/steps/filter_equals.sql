SELECT 'user_referral_logs' AS table_name, user_referral_id AS key_value, referral_log_id AS kept_id
FROM @latest_referral_log
UNION ALL SELECT 'lead_logs', lead_id, lead_log_id FROM @latest_lead
UNION ALL SELECT 'user_logs', user_id, user_log_id FROM @latest_membership
