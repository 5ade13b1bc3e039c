WITH pooled(club_text, zone_text) AS (
    SELECT homeclub, timezone_homeclub FROM user_logs
    UNION ALL SELECT preferred_location, timezone_location FROM lead_logs
    UNION ALL SELECT transaction_location, timezone_transaction FROM paid_transactions
), zones AS (
    SELECT upper(trim(club_text, ' ')) AS club, zone_text AS zone_name, count(*) AS row_count
    FROM pooled
    WHERE @present(club_text) IS NOT NULL AND @present(zone_text) IS NOT NULL
    GROUP BY ALL
)
SELECT club, zone_name,
       first_value(zone_name) OVER (PARTITION BY club ORDER BY row_count DESC, zone_name) AS usual_zone,
       row_count,
       (sum(row_count) OVER (PARTITION BY club))::BIGINT AS club_rows
FROM zones
QUALIFY zone_name != usual_zone
