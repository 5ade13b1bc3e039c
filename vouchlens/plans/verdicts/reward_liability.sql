WITH grants AS (
    SELECT referral_id, referrer_homeclub, max(reward_value) AS days, bool_and(is_business_logic_valid) AS is_valid,
           date_trunc('month', min(reward_granted_at))::DATE AS grant_month
    FROM @corrected_rows
    WHERE reward_value > 0 AND reward_granted_at IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT referrer_homeclub, grant_month, count(*) AS grant_count, sum(days)::BIGINT AS granted_days,
           coalesce(sum(days) FILTER (NOT is_valid), 0)::BIGINT AS invalid_days
    FROM grants
    GROUP BY ALL
)
SELECT *, (sum(invalid_days) OVER (PARTITION BY referrer_homeclub ORDER BY grant_month))::BIGINT AS invalid_days_to_date
FROM months
