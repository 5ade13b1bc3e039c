WITH delays AS (
    SELECT referrer_homeclub, referral_source_category, count(*) AS row_count,
           list(num_reward_days ORDER BY num_reward_days) AS days
    FROM @referral_report_corrected
    WHERE num_reward_days IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE days,
       days[ceil(0.5 * row_count)::BIGINT] AS p50_days,
       days[ceil(0.9 * row_count)::BIGINT] AS p90_days,
       days[ceil(0.99 * row_count)::BIGINT] AS p99_days,
       list_avg(days) AS mean_days,
       days[-1] AS max_days
FROM delays
