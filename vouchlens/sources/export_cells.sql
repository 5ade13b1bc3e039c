-- Every cell of the seven tables as text, with empty text as null.
WITH stacked AS (
    SELECT 'user_referrals' AS table_name, COLUMNS(*)::VARCHAR FROM user_referrals
    UNION ALL BY NAME SELECT 'user_referral_logs' AS table_name, COLUMNS(*)::VARCHAR FROM user_referral_logs
    UNION ALL BY NAME SELECT 'user_logs' AS table_name, COLUMNS(*)::VARCHAR FROM user_logs
    UNION ALL BY NAME SELECT 'lead_logs' AS table_name, COLUMNS(*)::VARCHAR FROM lead_logs
    UNION ALL BY NAME SELECT 'paid_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM paid_transactions
    UNION ALL BY NAME SELECT 'referral_rewards' AS table_name, COLUMNS(*)::VARCHAR FROM referral_rewards
    UNION ALL BY NAME
    SELECT 'user_referral_statuses' AS table_name, COLUMNS(*)::VARCHAR FROM user_referral_statuses
), cells AS (
    FROM stacked UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, kind, nullif(cell, '') AS cell
FROM cells JOIN @export_columns USING (table_name, column_name)
