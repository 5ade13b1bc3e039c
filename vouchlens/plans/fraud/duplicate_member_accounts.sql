WITH accounts AS (
    SELECT user_id, phone_number, @name(name) AS person_name,
           (SELECT count(*) FROM user_referrals WHERE referrer_id = user_id) AS referral_count
    FROM @latest_membership
    WHERE user_id != 'null' AND name != 'null' AND phone_number != 'null'
)
SELECT user_id,
       min(user_id) OVER person AS main_user_id,
       count(*) OVER person AS account_count,
       referral_count,
       (sum(referral_count) OVER person)::BIGINT AS person_referral_count
FROM accounts
WINDOW person AS (PARTITION BY phone_number, person_name)
QUALIFY account_count > 1
