WITH wanted(link, written, key_value) AS (
    SELECT 'log', referral_id, referral_id FROM user_referrals
    UNION ALL SELECT 'status', user_referral_status_id, @integer(user_referral_status_id)::VARCHAR FROM user_referrals
    UNION ALL SELECT 'reward', referral_reward_id, @integer(referral_reward_id)::VARCHAR FROM user_referrals
    UNION ALL SELECT 'transaction', transaction_id, transaction_id FROM user_referrals
    UNION ALL SELECT 'lead', referee_id, referee_id FROM user_referrals WHERE referral_source = 'Lead'
    UNION ALL SELECT 'referrer', referrer_id, referrer_id FROM user_referrals
), offered(link, key_value) AS (
    SELECT 'log', @present(user_referral_id) FROM user_referral_logs
    UNION SELECT 'status', @integer(id)::VARCHAR FROM user_referral_statuses
    UNION SELECT 'reward', @integer(id)::VARCHAR FROM referral_rewards
    UNION SELECT 'transaction', @present(transaction_id) FROM paid_transactions
    UNION SELECT 'lead', @present(lead_id) FROM lead_logs
    UNION SELECT 'referrer', @present(user_id) FROM user_logs
), orphans AS (
    FROM offered ANTI JOIN wanted USING (link, key_value)
)
SELECT l.link,
       count(w.link) AS referral_count,
       count(w.link) - count(@present(w.written)) AS missing_count,
       count(o.key_value) AS matched_count,
       count(@present(w.written)) - count(o.key_value) AS unmatched_count,
       (SELECT count(key_value) FROM orphans WHERE orphans.link = l.link) AS orphan_keys
FROM unnest(['log', 'status', 'reward', 'transaction', 'lead', 'referrer']) l(link)
LEFT JOIN wanted w ON w.link = l.link
LEFT JOIN offered o ON o.link = w.link AND o.key_value = w.key_value
GROUP BY l.link
