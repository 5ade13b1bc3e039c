-- The corrected report, with the reward's value beside it.
WITH payments AS (
    SELECT @present(transaction_id) AS id, @present(transaction_status) AS state,
           @present(transaction_location) AS place, @present(transaction_type) AS kind,
           @time(transaction_at) AS paid, @zone(timezone_transaction) AS zone_name
    FROM paid_transactions
), joined AS (
    SELECT r.*, p.state, p.place, p.kind, p.paid, p.zone_name AS payment_zone,
           l.referral_log_id, l.is_reward_granted,
           CASE WHEN l.is_reward_granted THEN l.reward_granted_at END AS granted,
           m.name, m.phone_number, m.homeclub, m.is_deleted, m.instant AS expiry,
           @present(s.description) AS status,
           @leading(w.reward_value) AS reward_value,
           CASE r.referral_source WHEN 'User Sign Up' THEN 'Online' WHEN 'Draft Transaction' THEN 'Offline'
                                  ELSE @present(d.lead_source_category) END AS category,
           coalesce(m.zone_name, p.zone_name, @zone(d.timezone_location), 'UTC') AS report_zone
    FROM @typed_referrals r
    LEFT JOIN @latest_referral_log l ON nullif(l.user_referral_id, 'null') = r.referral_id
    LEFT JOIN user_referral_statuses s ON @integer(s.id) = r.status_id
    LEFT JOIN referral_rewards w ON @integer(w.id) = r.reward_id
    LEFT JOIN payments p ON p.id = r.transaction_id
    LEFT JOIN @latest_lead d ON d.lead_id = CASE WHEN r.referral_source = 'Lead' THEN r.referee_id END
    LEFT JOIN @current_members m ON m.user_id = r.referrer_id
)
SELECT referral_log_id AS referral_details_id,
       referral_id,
       @title(referral_source) AS referral_source,
       @title(category) AS referral_source_category,
       @local(j.referral_at, report_zone) AS referral_at,
       referrer_id,
       @present(name) AS referrer_name,
       @present(phone_number) AS referrer_phone_number,
       @present(homeclub) AS referrer_homeclub,
       referee_id,
       @title(referee_name) AS referee_name,
       referee_phone,
       @title(status) AS referral_status,
       (@local(granted, report_zone)::DATE - @local(j.referral_at, report_zone)::DATE)::INTEGER AS num_reward_days,
       transaction_id,
       @title(state) AS transaction_status,
       @local(paid, payment_zone) AS transaction_at,
       @title(place) AS transaction_location,
       @title(kind) AS transaction_type,
       @local(updated_at, report_zone) AS updated_at,
       @local(granted, report_zone) AS reward_granted_at,
       (reward_value > 0 AND lower(status) = 'berhasil' AND lower(state) = 'paid' AND lower(kind) = 'new'
            AND paid > j.referral_at AND expiry > TIMESTAMP '2024-07-15' AND NOT is_deleted AND is_reward_granted
            AND date_trunc('month', @local(paid, report_zone))
                = date_trunc('month', @local(j.referral_at, report_zone))
        OR lower(status) IN ('menunggu', 'tidak berhasil') AND reward_value IS NULL
            AND (paid < j.referral_at OR lower(state) = 'paid' AND paid > j.referral_at) IS NOT TRUE
       ) IS TRUE AS is_business_logic_valid,
       reward_value
FROM joined j
