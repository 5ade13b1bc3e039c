-- Transactions whose latest row is a refund.
SELECT transaction_id, @time(transaction_at) AS refunded_at
FROM paid_transactions
WHERE @present(transaction_id) IS NOT NULL
QUALIFY lower(transaction_status) = 'refunded' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY refunded_at DESC NULLS LAST, transaction_status DESC NULLS LAST) = 1
