SELECT file_name, record_no,
       nullif(fields[list_position(header, 'transaction_id')], '') AS transaction_id,
       nullif(fields[list_position(header, 'transaction_status')], '') AS transaction_status,
       nullif(fields[list_position(header, 'transaction_at')], '') AS transaction_at,
       nullif(fields[list_position(header, 'transaction_location')], '') AS transaction_location,
       nullif(fields[list_position(header, 'timezone_transaction')], '') AS timezone_transaction,
       nullif(fields[list_position(header, 'transaction_type')], '') AS transaction_type
FROM @till_lines
WHERE record_no > 0
