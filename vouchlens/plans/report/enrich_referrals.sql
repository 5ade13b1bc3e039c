WITH statuses AS (
    SELECT @integer(id) AS id, description, @time(created_at) AS created FROM user_referral_statuses
), rewards AS (
    SELECT @integer(id) AS id, @integer(reward_value) AS reward_value, @integer(reward_type) AS reward_type,
           @time(created_at) AS created
    FROM referral_rewards
)
SELECT referral_id,
       l.referral_log_id AS referral_details_id,
       c.referral_source,
       c.referral_source_category,
       @local(t.referral_at, m.zone_name) AS referral_at,
       @local(t.updated_at, m.zone_name) AS updated_at,
       nullif(r.referrer_id, '') AS referrer_id,
       m.name AS referrer_name,
       m.phone_number AS referrer_phone_number,
       m.homeclub AS referrer_homeclub,
       m.timezone_homeclub,
       m.membership_expired_date,
       m.is_deleted,
       nullif(r.referee_id, '') AS referee_id,
       nullif(@title(r.referee_name), '') AS referee_name,
       nullif(r.referee_phone, '') AS referee_phone,
       nullif(@title(s.description), '') AS referral_status,
       @local(s.created, m.zone_name) AS status_created_at,
       w.reward_value,
       w.reward_type,
       @local(w.created, m.zone_name) AS reward_created_at,
       nullif(r.transaction_id, '') AS transaction_id,
       p.transaction_status,
       p.transaction_at,
       p.transaction_location,
       p.transaction_type,
       @local(l.reward_granted_at, m.zone_name) AS reward_granted_at,
       l.is_reward_granted
FROM user_referrals r
JOIN @typed_referrals t USING (referral_id)
JOIN @source_category c USING (referral_id)
LEFT JOIN @latest_referral_log l ON l.user_referral_id = referral_id
LEFT JOIN statuses s ON s.id = t.status_id
LEFT JOIN rewards w ON w.id = t.reward_id
LEFT JOIN @conform_payments p ON p.transaction_id = r.transaction_id
LEFT JOIN @current_members m ON m.user_id = r.referrer_id
