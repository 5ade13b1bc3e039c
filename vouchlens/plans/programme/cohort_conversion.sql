WITH referrals AS (
    SELECT date_trunc('month', referral_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size,
           (SELECT min(epoch_us(transaction_at)) FROM @typed_payments p
            WHERE p.transaction_id = r.transaction_id AND is_paid AND is_new AND transaction_at > referral_at)
               - epoch_us(referral_at) AS delay
    FROM @typed_referrals r
), weeks AS (
    SELECT cohort_month, (delay // 604800000000)::INTEGER AS week_no, cohort_size, count(*) AS converted
    FROM referrals
    WHERE delay IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(converted) OVER (PARTITION BY cohort_month ORDER BY week_no))::BIGINT AS converted_to_date,
       converted_to_date / cohort_size AS share_to_date
FROM weeks
