WITH windows AS (
    SELECT referrer_id, is_rewarded,
           time_bucket(INTERVAL 15 MINUTE, referral_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM @typed_referrals
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
)
SELECT referrer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS referral_count,
       count(*) FILTER (is_rewarded) AS rewarded_count
FROM windows
GROUP BY ALL
HAVING count(*) >= 5
