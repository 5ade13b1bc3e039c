FROM @profile_catalog WHERE table_name = 'user_referrals'
