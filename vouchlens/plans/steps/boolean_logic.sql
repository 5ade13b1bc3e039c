SELECT referral_id,
       valid_rewarded OR valid_unrewarded AS accepted,
       reward_without_success OR reward_without_transaction OR paid_without_reward OR success_without_reward
           OR transaction_before_referral AS rejected
FROM @ruled_rows
