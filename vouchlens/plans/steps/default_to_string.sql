SELECT referral_id, referee_id, referee_name, referee_phone, referral_source, referrer_id, transaction_id
FROM @typed_referrals
