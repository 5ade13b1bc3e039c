SELECT @integer(id) AS status_id FROM user_referral_statuses WHERE lower(description) = 'berhasil'
