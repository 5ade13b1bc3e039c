SELECT club, @local(transaction_at, zone_name)::DATE AS local_date,
       count(DISTINCT transaction_id) AS paid_count,
       count(DISTINCT transaction_id) FILTER (is_new) AS new_count
FROM @typed_payments
WHERE is_paid AND transaction_id IS NOT NULL AND club IS NOT NULL AND local_date IS NOT NULL
GROUP BY ALL
