WITH local_times(table_name, column_name, time_text, zone_text) AS (
    SELECT 'lead_logs', 'created_at', created_at, timezone_location FROM lead_logs
    UNION ALL SELECT 'user_logs', 'membership_expired_date', membership_expired_date, timezone_homeclub FROM user_logs
    UNION ALL SELECT 'paid_transactions', 'transaction_at', transaction_at, timezone_transaction FROM paid_transactions
), zoneless AS (
    SELECT table_name, column_name, count(*) AS lost
    FROM local_times
    WHERE @time(time_text) IS NOT NULL AND @zone(zone_text) IS NULL
    GROUP BY ALL
)
SELECT table_name, column_name,
       count(is_readable) AS row_count,
       count(is_readable) FILTER (@present(cell) IS NULL) AS missing_count,
       count(@present(cell)) FILTER (NOT is_readable) AS unreadable_count,
       coalesce(max(lost), 0) AS no_zone_count,
       count(*) FILTER (is_readable) - coalesce(max(lost), 0) AS typed_count
FROM @export_columns e
LEFT JOIN @parsed_cells USING (table_name, column_name)
LEFT JOIN zoneless USING (table_name, column_name)
WHERE e.kind IN ('time', 'integer', 'flag')
GROUP BY table_name, column_name
