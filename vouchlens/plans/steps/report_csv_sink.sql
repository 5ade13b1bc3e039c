FROM @referral_report
