WITH stages AS (
    SELECT c.referral_source, c.referral_source_category, is_reward_granted,
           transaction_id IS NOT NULL AS has_transaction,
           transaction_id IN (SELECT transaction_id FROM @typed_payments WHERE is_paid) AS is_paid,
           status_id IN @successful_statuses AS is_successful
    FROM @typed_referrals
    JOIN @source_category c USING (referral_id)
    LEFT JOIN @latest_referral_log ON user_referral_id = referral_id
)
SELECT referral_source, referral_source_category,
       count(*) AS referred,
       count(*) FILTER (has_transaction) AS with_transaction,
       count(*) FILTER (is_paid) AS paid,
       count(*) FILTER (is_paid AND is_successful) AS successful,
       count(*) FILTER (is_paid AND is_successful AND is_reward_granted) AS granted
FROM stages
GROUP BY ALL
