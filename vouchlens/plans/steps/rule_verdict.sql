SELECT referral_id, is_business_logic_valid FROM @referral_report
