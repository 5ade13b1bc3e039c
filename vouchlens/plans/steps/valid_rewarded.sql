SELECT referral_id, reward_value, valid_rewarded FROM @ruled_rows
