WITH referrers AS (
    SELECT referrer_homeclub, referrer_id, count(DISTINCT referral_id) AS referral_count,
           count(DISTINCT referral_id) FILTER (NOT is_business_logic_valid) AS invalid_count
    FROM @referral_report
    WHERE referrer_id != 'null' AND referrer_homeclub != 'null'
    GROUP BY ALL
)
SELECT referrer_homeclub,
       row_number() OVER (PARTITION BY referrer_homeclub
                          ORDER BY invalid_count DESC, referral_count, referrer_id)::INTEGER AS club_rank,
       referrer_id, referral_count, invalid_count
FROM referrers
WHERE invalid_count > 0
QUALIFY club_rank <= 10
