SELECT referral_id, reward_id AS referral_reward_id,
       @integer(reward_value) AS reward_value, @integer(reward_type) AS reward_type
FROM @typed_referrals LEFT JOIN referral_rewards ON @integer(id) = reward_id
