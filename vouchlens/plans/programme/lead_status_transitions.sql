WITH history AS (
    SELECT lead_id, id, epoch_us(@time(created_at)) AS micros, lower(trim(current_status, ' ')) AS status
    FROM lead_logs
    WHERE @present(lead_id) IS NOT NULL AND @present(current_status) IS NOT NULL AND micros IS NOT NULL
), stays AS (
    FROM history QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY lead_id ORDER BY micros, id)
), moves AS (
    SELECT lead_id, lag(status) OVER by_time AS from_status, status AS to_status,
           (micros - lag(micros) OVER by_time) / 3600e6 AS hours
    FROM stays
    WINDOW by_time AS (PARTITION BY lead_id ORDER BY micros, id)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT lead_id) AS lead_count,
       avg(hours) AS mean_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
