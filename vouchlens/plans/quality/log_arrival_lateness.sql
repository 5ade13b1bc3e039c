WITH logs(table_name, id, micros) AS (
    SELECT 'user_referral_logs', id, epoch_us(created_at) FROM @typed_logs
    UNION ALL SELECT 'lead_logs', id, epoch_us(@time(created_at)) FROM lead_logs
), late AS (
    SELECT table_name, (max(micros) OVER (PARTITION BY table_name ORDER BY id) - micros) / 1e6 AS seconds
    FROM logs
    WHERE micros IS NOT NULL
)
SELECT table_name,
       CASE WHEN seconds = 0 THEN 'on_time' WHEN seconds <= 60 THEN 'minute' WHEN seconds <= 3600 THEN 'hour'
            WHEN seconds <= 86400 THEN 'day' WHEN seconds <= 604800 THEN 'week' ELSE 'longer' END AS band,
       count(*) AS row_count,
       floor(max(seconds))::BIGINT AS max_late_seconds
FROM late
GROUP BY ALL
