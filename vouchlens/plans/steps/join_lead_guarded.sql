SELECT referral_id, nullif(referral_source, '') AS referral_source, nullif(referee_id, '') AS referee_id,
       lead_log_id, lead_source_category
FROM user_referrals LEFT JOIN @latest_lead ON lead_id = CASE WHEN referral_source = 'Lead' THEN referee_id END
