WITH daily AS (
    SELECT upper(trim(homeclub, ' ')) AS club, @local(referred, zone_name)::DATE AS local_date,
           count(*) AS referral_count
    FROM (SELECT referrer_id, @time(referral_at) AS referred FROM user_referrals)
    JOIN @current_members ON user_id = referrer_id
    WHERE homeclub != 'null' AND local_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(referral_count), 0)::BIGINT FROM daily earlier
               WHERE earlier.club = daily.club
                 AND daily.local_date - earlier.local_date BETWEEN 1 AND 28) AS prior_count
    FROM daily
)
SELECT *, referral_count >= 5 AND 28 * referral_count > 3 * prior_count AS is_spike FROM compared
