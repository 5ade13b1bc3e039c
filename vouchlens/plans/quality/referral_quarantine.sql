WITH checked AS (
    SELECT referral_id, nullif(concat_ws(',',
        CASE WHEN referral_at IS NULL THEN 'bad_referral_at' END,
        CASE WHEN updated_at IS NULL THEN 'bad_updated_at' END,
        CASE WHEN updated_at < referral_at THEN 'updated_before_referral' END,
        CASE WHEN referral_source IN ('User Sign Up', 'Draft Transaction', 'Lead') IS NOT TRUE
             THEN 'unknown_source' END,
        CASE WHEN status_id IN (SELECT @integer(id) FROM user_referral_statuses) IS NOT TRUE THEN 'unknown_status' END,
        CASE WHEN is_rewarded AND reward_id IN (SELECT @integer(id) FROM referral_rewards) IS NOT TRUE
             THEN 'unknown_reward' END,
        CASE WHEN referee_id IS NULL AND referee_phone IS NULL THEN 'no_referee' END), '') AS reasons
    FROM @typed_referrals
)
SELECT referral_id, reasons IS NULL AS accepted, reasons FROM checked
