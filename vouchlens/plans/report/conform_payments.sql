SELECT nullif(transaction_id, '') AS transaction_id,
       nullif(@title(transaction_status), '') AS transaction_status,
       instant AS transaction_instant,
       @local(instant, zone_name) AS transaction_at,
       nullif(@title(transaction_location), '') AS transaction_location,
       nullif(timezone_transaction, '') AS timezone_transaction,
       nullif(@title(transaction_type), '') AS transaction_type
FROM (SELECT *, @time(transaction_at) AS instant, @zone(timezone_transaction) AS zone_name FROM paid_transactions)
