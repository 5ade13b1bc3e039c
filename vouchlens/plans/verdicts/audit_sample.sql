SELECT *,
       row_number() OVER (stratum ORDER BY sha256('audit:' || referral_id))::INTEGER AS draw_no,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM (SELECT referral_id, referrer_homeclub, bool_and(is_business_logic_valid) AS is_valid
      FROM @referral_report GROUP BY ALL)
WINDOW stratum AS (PARTITION BY referrer_homeclub, is_valid)
QUALIFY draw_no <= 20
