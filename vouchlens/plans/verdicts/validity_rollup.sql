SELECT grouping(referrer_homeclub, referral_month, referral_source_category)::INTEGER AS total_level,
       referrer_homeclub, referral_month, referral_source_category,
       count(*) AS row_count,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows,
       invalid_rows / row_count AS invalid_share,
       count(DISTINCT nullif(referrer_id, 'null')) AS referrer_count
FROM (SELECT *, date_trunc('month', referral_at)::DATE AS referral_month FROM @referral_report)
GROUP BY CUBE (referrer_homeclub, referral_month, referral_source_category)
HAVING count(*) > 0
