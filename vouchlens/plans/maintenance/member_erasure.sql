WITH report AS @referral_report,
layout(table_name, column_name) AS (
    VALUES ('user_logs', 'name'), ('user_logs', 'phone_number'),
           ('user_referrals', 'referee_name'), ('user_referrals', 'referee_phone'),
           ('referral_updates', 'referee_name'), ('referral_updates', 'referee_phone'),
           ('referral_report', 'referee_name'), ('referral_report', 'referee_phone'),
           ('referral_report', 'referrer_name'), ('referral_report', 'referrer_phone_number')
), cells(table_name, column_name, owner, cell) AS (
    SELECT 'user_logs', unnest(['name', 'phone_number']), user_id, unnest([name, phone_number]) FROM user_logs
    UNION ALL
    SELECT 'user_referrals', unnest(['referee_name', 'referee_phone']), referee_id, unnest([referee_name, referee_phone])
    FROM user_referrals
    UNION ALL
    SELECT 'referral_updates', unnest(['referee_name', 'referee_phone']), referee_id,
           unnest([referee_name, referee_phone])
    FROM referral_updates
    UNION ALL
    SELECT 'referral_report', unnest(['referee_name', 'referee_phone', 'referrer_name', 'referrer_phone_number']),
           unnest([referee_id, referee_id, referrer_id, referrer_id]),
           unnest([referee_name, referee_phone, referrer_name, referrer_phone_number])
    FROM report
), marked AS (
    SELECT *, (owner IN (SELECT user_id FROM @current_members WHERE is_deleted AND user_id != 'null')) IS TRUE AS erased
    FROM cells
)
SELECT table_name, column_name, count(erased) AS row_count,
       count(*) FILTER (erased AND cell != '') AS erased_count,
       count(*) FILTER (NOT erased AND cell != '') AS kept_count
FROM layout LEFT JOIN marked USING (table_name, column_name)
GROUP BY ALL
