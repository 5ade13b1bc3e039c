SELECT referral_id, referrer_id, referral_at,
       count(*) OVER (PARTITION BY referrer_id ORDER BY epoch_us(referral_at)
                      RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS recent_count,
       (epoch_us(referral_at)
        - lag(epoch_us(referral_at)) OVER (PARTITION BY referrer_id ORDER BY referral_at, referral_id)) // 1000000
           AS seconds_since_previous
FROM @typed_referrals
WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
QUALIFY recent_count >= 5
