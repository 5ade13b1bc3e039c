-- Referrals with typed times and ids, and missing values as null.
SELECT referral_id,
       @time(referral_at) AS referral_at,
       @present(referee_id) AS referee_id,
       @present(referee_name) AS referee_name,
       @present(referee_phone) AS referee_phone,
       @integer(referral_reward_id) AS reward_id,
       @present(referral_reward_id) IS NOT NULL AS is_rewarded,
       @present(referral_source) AS referral_source,
       @present(referrer_id) AS referrer_id,
       @present(transaction_id) AS transaction_id,
       @time(updated_at) AS updated_at,
       @integer(user_referral_status_id) AS status_id
FROM user_referrals
