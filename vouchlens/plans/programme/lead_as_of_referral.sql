WITH history AS (SELECT *, @time(created_at) AS instant FROM lead_logs)
SELECT referral_id, id AS lead_log_id,
       nullif(source_category, '') AS source_category,
       nullif(current_status, '') AS current_status,
       (SELECT count(*) FROM history WHERE lead_id = referee_id AND instant > referral_at) AS later_logs
FROM @typed_referrals LEFT JOIN history ON lead_id = referee_id AND instant <= referral_at
WHERE referral_source = 'Lead'
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY instant DESC, id DESC) = 1
