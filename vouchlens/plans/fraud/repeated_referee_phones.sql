SELECT referee_phone,
       count(*) AS referral_count,
       count(DISTINCT referrer_id) AS referrer_count,
       count(DISTINCT referee_id) AS referee_id_count,
       count(DISTINCT @name(referee_name)) AS name_count,
       min(referral_at) AS first_at,
       max(referral_at) AS last_at
FROM @typed_referrals
WHERE referee_phone IS NOT NULL
GROUP BY referee_phone
HAVING count(*) > 1
