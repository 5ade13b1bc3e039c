-- Enriched rows with `valid_until`: a row is valid as of any moment before that one.
SELECT *,
       CASE WHEN reward_value > 0 AND referral_status = 'Berhasil' AND transaction_id IS NOT NULL
                 AND transaction_status = 'Paid' AND transaction_type = 'New' AND transaction_at > referral_at
                 AND date_trunc('month', transaction_at) = date_trunc('month', referral_at)
                 AND membership_expired_date IS NOT NULL AND NOT is_deleted AND is_reward_granted
            THEN membership_expired_date
            WHEN referral_status IN ('Menunggu', 'Tidak Berhasil') AND reward_value IS NULL
                 AND (transaction_at < referral_at
                      OR transaction_status = 'Paid' AND transaction_at > referral_at) IS NOT TRUE
            THEN TIMESTAMP 'infinity'
            ELSE TIMESTAMP '-infinity' END AS valid_until
FROM @enrich_referrals
