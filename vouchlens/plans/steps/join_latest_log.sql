SELECT referral_id, referral_log_id AS referral_details_id, reward_granted_at, is_reward_granted
FROM user_referrals LEFT JOIN @latest_referral_log ON user_referral_id = referral_id
