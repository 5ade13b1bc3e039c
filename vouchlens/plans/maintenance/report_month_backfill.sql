WITH stored AS (
    SELECT valid_until, coalesce(strftime(referral_at, '%Y-%m'), 'unknown') AS report_month,
           IF(report_month BETWEEN '2024-04' AND '2024-06', DATE '2025-01-15', DATE '2024-07-15') AS as_of_date
    FROM @judged_rows
)
SELECT report_month, as_of_date, count(*) AS row_count, count(*) FILTER (valid_until > as_of_date) AS valid_rows
FROM stored
GROUP BY report_month, as_of_date
