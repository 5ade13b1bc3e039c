WITH lost AS (
    SELECT referral_id, @time(referral_at) AS referred, upper(trim(homeclub, ' ')) AS club
    FROM user_referrals JOIN @latest_membership ON user_id = referrer_id
    WHERE referral_source = 'Draft Transaction' AND @present(transaction_id) IS NULL AND homeclub != 'null'
), pairs AS (
    SELECT referral_id, transaction_id, epoch_us(transaction_at) - epoch_us(referred) AS gap
    FROM lost JOIN (FROM @typed_payments ANTI JOIN user_referrals USING (transaction_id)) USING (club)
    WHERE transaction_id IS NOT NULL AND abs(gap) <= 120000000
)
SELECT referral_id, transaction_id, floor(gap / 1000)::BIGINT AS gap_ms
FROM pairs
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY abs(gap), gap, transaction_id) = 1
