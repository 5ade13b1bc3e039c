WITH earned AS (
    SELECT referral_id, is_rewarded, min(p.transaction_at) AS paid_at
    FROM @typed_referrals r
    JOIN @typed_payments p USING (transaction_id)
    JOIN @current_members m ON m.user_id = r.referrer_id
    LEFT JOIN @latest_lead d ON d.lead_id = CASE WHEN r.referral_source = 'Lead' THEN r.referee_id END,
    LATERAL (SELECT coalesce(m.zone_name, p.zone_name, @zone(d.timezone_location), 'UTC') AS report_zone)
    WHERE status_id IN @successful_statuses AND is_paid AND is_new AND p.transaction_at > r.referral_at
      AND date_trunc('month', @local(p.transaction_at, report_zone))
          = date_trunc('month', @local(r.referral_at, report_zone))
      AND m.instant > TIMESTAMP '2024-07-15' AND NOT m.is_deleted
    GROUP BY ALL
)
SELECT DISTINCT referral_id, referrer_id, referrer_homeclub, transaction_id,
       CASE WHEN reward_value > 0 THEN 'grant' WHEN is_rewarded THEN 'reward_value' ELSE 'assignment' END AS missing_step,
       paid_at,
       floor((epoch_us(TIMESTAMP '2024-07-15') - epoch_us(paid_at)) / 86400e6)::BIGINT AS days_waiting
FROM earned
JOIN @corrected_rows USING (referral_id)
WHERE (referral_id IN (SELECT user_referral_id FROM @typed_logs WHERE is_reward_granted)) IS NOT TRUE
  AND transaction_id NOT IN (SELECT transaction_id FROM @standing_refunds)
