SELECT nullif(r.referral_source, '') AS written_source, referral_source_category, count(*) AS referral_count
FROM user_referrals r JOIN @source_category USING (referral_id)
GROUP BY ALL
