SELECT r.referral_id, r.transaction_id,
       m.zone_name AS referrer_zone,
       p.timezone_transaction AS transaction_zone,
       floor((epoch_us(p.transaction_instant) - epoch_us(r.referred)) / 1000)::BIGINT AS true_gap_ms,
       floor((epoch_us(p.transaction_at) - epoch_us(@local(r.referred, m.zone_name))) / 1000)::BIGINT AS local_gap_ms
FROM (SELECT *, @time(referral_at) AS referred FROM user_referrals) r
JOIN @conform_payments p ON p.transaction_id = r.transaction_id
JOIN @current_members m ON m.user_id = r.referrer_id
WHERE sign(true_gap_ms) != sign(local_gap_ms)
