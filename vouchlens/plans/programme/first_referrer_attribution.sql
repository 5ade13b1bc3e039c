WITH claims AS (
    SELECT *, first_value(referral_id) OVER by_time AS credited_referral_id,
              first_value(referrer_id) OVER by_time AS credited_referrer_id
    FROM @typed_referrals
    WHERE referee_id != referrer_id
    WINDOW by_time AS (PARTITION BY referee_id ORDER BY referral_at NULLS LAST, referral_id)
)
SELECT referee_id, credited_referral_id, credited_referrer_id,
       count(DISTINCT referrer_id) AS referrer_count,
       count(*) AS referral_count,
       count(*) FILTER (is_rewarded AND referrer_id != credited_referrer_id) AS rewards_to_others
FROM claims
GROUP BY ALL
HAVING referrer_count > 1
