WITH rewarded AS (
    SELECT list_transform([
               referral_status = 'Berhasil', transaction_id IS NOT NULL, transaction_status = 'Paid',
               transaction_type = 'New', transaction_at > referral_at, month(transaction_at) = month(referral_at),
               year(transaction_at) = year(referral_at), membership_expired_date > TIMESTAMP '2024-07-15',
               NOT is_deleted, is_reward_granted
           ], lambda met: (met IS NOT TRUE)::INTEGER) AS failed
    FROM @enrich_referrals
    WHERE reward_value > 0
)
SELECT n::INTEGER AS condition_no,
       (SELECT count(*) FROM rewarded WHERE failed[n] = 1) AS failed_rows,
       (SELECT count(*) FROM rewarded WHERE failed[n] = 1 AND list_sum(failed) = 1) AS only_failure_rows,
       (SELECT count(*) FROM rewarded WHERE list_sum(failed[1:n]) = 0) AS surviving_rows
FROM range(1, 11) conditions(n)
