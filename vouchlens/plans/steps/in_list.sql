SELECT referral_id, referral_status, referral_status IN ('Menunggu', 'Tidak Berhasil') AS is_pending_or_failed
FROM @without(enrich_referrals, paid_transactions, referral_rewards)
