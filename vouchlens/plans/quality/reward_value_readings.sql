SELECT id AS reward_id,
       nullif(reward_value, '') AS reward_text,
       @number(reward_value)::DOUBLE AS as_number,
       @integer(reward_value) AS as_integer,
       @leading(reward_value) AS leading_integer,
       (SELECT count(*) FROM @typed_referrals r WHERE r.reward_id = @integer(id)) AS referral_count
FROM referral_rewards
