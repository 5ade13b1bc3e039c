WITH counts AS (
    SELECT file_name, coalesce(header, []) AS header,
           count(*) FILTER (record_no > 0) AS record_count,
           count(*) FILTER (len(fields) < len(header)) AS short_count,
           count(*) FILTER (len(fields) > len(header)) AS long_count,
           ['timezone_transaction', 'transaction_at', 'transaction_id', 'transaction_location',
            'transaction_status', 'transaction_type'] AS expected
    FROM payment_files LEFT JOIN @till_lines USING (file_name)
    GROUP BY ALL
)
SELECT file_name, record_count, short_count, long_count,
       nullif(array_to_string(list_filter(expected, lambda name: name NOT IN header), ','), '') AS absent_columns,
       len(list_filter(header, lambda name: name NOT IN expected))::INTEGER AS unknown_count,
       CASE WHEN len(header) = 0 THEN 'empty'
            WHEN absent_columns IS NOT NULL THEN 'bad_header'
            WHEN short_count + long_count > 0 THEN 'bad_lines'
            ELSE 'ok' END AS outcome
FROM counts
