-- Enriched rows with the seven rules, in three-valued logic.
SELECT *,
       reward_value > 0 AND referral_status = 'Berhasil' AND transaction_id IS NOT NULL
           AND transaction_status = 'Paid' AND transaction_type = 'New' AND transaction_at > referral_at
           AND date_trunc('month', transaction_at) = date_trunc('month', referral_at)
           AND membership_expired_date > TIMESTAMP '2024-07-15' AND NOT is_deleted AND is_reward_granted
           AS valid_rewarded,
       referral_status IN ('Menunggu', 'Tidak Berhasil') AND reward_value IS NULL AS valid_unrewarded,
       reward_value > 0 AND referral_status != 'Berhasil' AS reward_without_success,
       reward_value > 0 AND transaction_id IS NULL AS reward_without_transaction,
       reward_value IS NULL AND transaction_id IS NOT NULL AND transaction_status = 'Paid'
           AND transaction_at > referral_at AS paid_without_reward,
       referral_status = 'Berhasil' AND coalesce(reward_value, 0) = 0 AS success_without_reward,
       transaction_at < referral_at AS transaction_before_referral
FROM @enrich_referrals
