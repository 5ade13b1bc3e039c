SELECT referral_id,
       reward_value > 0 AS has_reward,
       referral_status = 'Berhasil' AS is_successful,
       transaction_status = 'Paid' AS is_paid,
       transaction_type = 'New' AS is_new_membership,
       transaction_at > referral_at AS paid_after_referral,
       transaction_at < referral_at AS paid_before_referral
FROM @enrich_referrals
