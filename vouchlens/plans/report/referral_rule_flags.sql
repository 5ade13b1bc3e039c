SELECT referral_id, valid_rewarded, valid_unrewarded, reward_without_success, reward_without_transaction,
       paid_without_reward, success_without_reward, transaction_before_referral,
       (valid_rewarded OR valid_unrewarded) IS TRUE
           AND (reward_without_success OR reward_without_transaction OR paid_without_reward
                OR success_without_reward OR transaction_before_referral) IS NOT TRUE AS is_business_logic_valid
FROM @ruled_rows
