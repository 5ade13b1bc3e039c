SELECT referral_id, referral_at, reward_granted_at, num_reward_days
FROM @without(referral_report, paid_transactions, user_referral_statuses, referral_rewards)
