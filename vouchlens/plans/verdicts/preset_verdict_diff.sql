SELECT referral_id, valid_default, valid_corrected, default_rows, corrected_rows
FROM (SELECT referral_id, bool_and(is_business_logic_valid) AS valid_default, count(*) AS default_rows
      FROM @referral_report GROUP BY ALL)
JOIN (SELECT referral_id, bool_and(is_business_logic_valid) AS valid_corrected, count(*) AS corrected_rows
      FROM @referral_report_corrected GROUP BY ALL) USING (referral_id)
WHERE valid_default != valid_corrected
