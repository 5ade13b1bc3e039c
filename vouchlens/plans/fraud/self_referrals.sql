WITH known AS (SELECT DISTINCT user_id, phone_number, @present(name) AS name FROM user_logs)
SELECT referral_id, referrer_id,
       bool_or(referee_id = referrer_id) IS TRUE AS same_id,
       bool_or(referee_phone = phone_number) IS TRUE AS same_phone,
       bool_or(@name(referee_name) = @name(name)) IS TRUE AS same_name
FROM @typed_referrals LEFT JOIN known ON user_id = referrer_id
GROUP BY referral_id, referrer_id
HAVING same_id OR same_phone OR same_name
