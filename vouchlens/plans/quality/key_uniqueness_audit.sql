WITH stacked AS (
    SELECT 'user_referrals' AS table_name, referral_id AS raw_key, * FROM user_referrals
    UNION ALL BY NAME SELECT 'user_referral_logs' AS table_name, user_referral_id AS raw_key, * EXCLUDE id
                      FROM user_referral_logs
    UNION ALL BY NAME SELECT 'user_logs' AS table_name, user_id AS raw_key, * EXCLUDE id FROM user_logs
    UNION ALL BY NAME SELECT 'lead_logs' AS table_name, lead_id AS raw_key, * EXCLUDE id FROM lead_logs
    UNION ALL BY NAME SELECT 'paid_transactions' AS table_name, transaction_id AS raw_key, * FROM paid_transactions
    UNION ALL BY NAME SELECT 'user_referral_statuses' AS table_name, id AS raw_key, * FROM user_referral_statuses
    UNION ALL BY NAME SELECT 'referral_rewards' AS table_name, id AS raw_key, * FROM referral_rewards
), keyed AS (
    SELECT table_name, @present(raw_key) AS key_value, count(*) AS n, count(DISTINCT content) AS variants
    FROM (SELECT coalesce(COLUMNS(*), '') AS "\0" FROM stacked) content
    GROUP BY 1, 2
), layout(table_name, key_column) AS (
    VALUES ('user_referrals', 'referral_id'), ('user_referral_logs', 'user_referral_id'), ('user_logs', 'user_id'),
           ('lead_logs', 'lead_id'), ('paid_transactions', 'transaction_id'), ('user_referral_statuses', 'id'),
           ('referral_rewards', 'id')
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS missing_rows,
       count(key_value) AS distinct_keys,
       count(key_value) FILTER (n > 1) AS repeated_keys,
       count(key_value) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (key_value IS NOT NULL), 0) AS max_rows_per_key
FROM layout LEFT JOIN keyed USING (table_name)
GROUP BY ALL
