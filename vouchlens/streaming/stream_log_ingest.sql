SELECT *, CASE WHEN user_referral_id IS NULL THEN 'no_referral'
               WHEN created_at IS NULL THEN 'bad_time'
               WHEN is_reward_granted IS NULL THEN 'bad_flag'
               ELSE 'stored' END AS outcome
FROM @typed_logs
