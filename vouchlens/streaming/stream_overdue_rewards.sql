SELECT referral_id, updated_at + INTERVAL 168 HOUR AS due_at,
       min(@time(created_at)) FILTER (@flag(is_reward_granted)) AS granted_at
FROM @typed_referrals LEFT JOIN user_referral_logs ON user_referral_id = referral_id
WHERE status_id IN @successful_statuses AND due_at < TIMESTAMP '2024-07-15'
GROUP BY referral_id, due_at
HAVING granted_at IS NULL OR granted_at > due_at
