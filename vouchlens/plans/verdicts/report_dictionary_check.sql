WITH report AS (
    SELECT *, count(referral_details_id) OVER (PARTITION BY referral_details_id) AS same_details,
              count(*) OVER (PARTITION BY referral_id) AS same_referral,
              referrer_id IN (SELECT user_id FROM user_logs) AS is_known
    FROM @referral_report
), totals AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (referral_details_id IS NULL) AS details_id_null,
           count(*) FILTER (same_details > 1) AS details_id_repeated,
           count(*) FILTER (same_referral > 1) AS referral_id_repeated,
           count(*) FILTER (is_known IS NOT TRUE) AS referrer_unknown,
           count(*) FILTER (referral_at IS NULL) AS referral_at_null,
           count(*) FILTER (referral_status IS NULL) AS status_null,
           count(*) FILTER (num_reward_days < 0) AS reward_days_negative
    FROM report
)
SELECT check_name, checked_rows, failed_rows
FROM totals UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE checked_rows)))
