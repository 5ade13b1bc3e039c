-- Payment rows, typed, with missing values as null.
SELECT @present(transaction_id) AS transaction_id,
       coalesce(lower(transaction_status) = 'paid', false) AS is_paid,
       coalesce(lower(transaction_type) = 'new', false) AS is_new,
       @time(transaction_at) AS transaction_at,
       upper(trim(@present(transaction_location), ' ')) AS club,
       @zone(timezone_transaction) AS zone_name
FROM paid_transactions
