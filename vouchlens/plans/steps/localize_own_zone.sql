WITH written(table_name, key_text, time_text, zone_text) AS (
    SELECT 'lead_logs', lead_id, created_at, timezone_location FROM lead_logs
    UNION ALL
    SELECT 'user_logs', user_id, membership_expired_date, timezone_homeclub FROM user_logs
    UNION ALL
    SELECT 'paid_transactions', transaction_id, transaction_at, timezone_transaction FROM paid_transactions
), typed AS (
    SELECT table_name, @present(key_text) AS key_value, @time(time_text) AS instant, @zone(zone_text) AS zone_name
    FROM written
)
SELECT *, @local(instant, zone_name) AS local_time FROM typed
