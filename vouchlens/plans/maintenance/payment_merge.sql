WITH sound_lines AS (
    SELECT file_name, record_no
    FROM @till_lines JOIN @csv_file_audit USING (file_name)
    WHERE absent_columns IS NULL AND len(fields) = len(header)
), candidates AS (
    SELECT nullif(COLUMNS(*), '') AS "\0", 'table' AS origin FROM paid_transactions
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, record_no), 'file' AS origin
    FROM @csv_scan_by_header JOIN sound_lines USING (file_name, record_no)
)
FROM candidates
WHERE transaction_id != 'null'
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY @time(transaction_at) DESC NULLS LAST, origin, transaction_status DESC NULLS LAST,
             transaction_at DESC NULLS LAST, transaction_location DESC NULLS LAST,
             timezone_transaction DESC NULLS LAST, transaction_type DESC NULLS LAST) = 1
