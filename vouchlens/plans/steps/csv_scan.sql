SELECT nullif(COLUMNS(*), '') AS "\0" FROM user_referrals
