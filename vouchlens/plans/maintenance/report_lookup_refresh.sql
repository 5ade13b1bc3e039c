-- Each report is the usual one, with common table expressions standing in for some of its input tables.
WITH early_members AS (FROM user_logs QUALIFY row_number() OVER (ORDER BY id DESC) > count(*) OVER () // 20),
early_leads AS (FROM lead_logs QUALIFY row_number() OVER (ORDER BY id DESC) > count(*) OVER () // 20),
no_files AS (FROM payment_files WHERE false),
early_payments AS (WITH payment_files AS (FROM no_files) FROM @payment_merge),
merged AS @payment_merge,
first_report AS (
    WITH user_logs AS (FROM early_members), lead_logs AS (FROM early_leads), paid_transactions AS (FROM early_payments)
    SELECT referral_id, bool_and(is_business_logic_valid) AS was_valid FROM @referral_report GROUP BY ALL
), refreshed AS (
    WITH paid_transactions AS (FROM merged) FROM @referral_report
)
SELECT refreshed.*, was_valid FROM refreshed JOIN first_report USING (referral_id)
