WITH versions AS (
    FROM user_referrals
    UNION ALL BY NAME
    FROM referral_updates WHERE @present(referral_id) IS NOT NULL
), winners AS (
    SELECT *, CASE WHEN update_id IS NULL THEN 'kept'
                   WHEN referral_id IN (SELECT referral_id FROM user_referrals) THEN 'updated'
                   ELSE 'inserted' END AS action
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY referral_id
                               ORDER BY @time(updated_at) DESC NULLS LAST, update_id DESC NULLS LAST) = 1
)
SELECT nullif(COLUMNS(* EXCLUDE (update_id, action)), '') AS "\0", update_id, action FROM winners
