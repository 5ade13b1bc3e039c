SELECT referral_id,
       nullif(@title(r.referral_source), '') AS referral_source,
       CASE r.referral_source WHEN 'User Sign Up' THEN 'Online'
                              WHEN 'Draft Transaction' THEN 'Offline'
                              WHEN 'Lead' THEN @title(lead_source_category) END AS referral_source_category,
       lead_log_id
FROM user_referrals r
LEFT JOIN @latest_lead ON lead_id = CASE WHEN r.referral_source = 'Lead' THEN referee_id END
