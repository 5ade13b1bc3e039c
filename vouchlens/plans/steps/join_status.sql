SELECT referral_id, status_id AS user_referral_status_id, nullif(@title(description), '') AS referral_status
FROM @typed_referrals LEFT JOIN user_referral_statuses ON @integer(id) = status_id
