SELECT table_name, column_name, cell AS written, count(*) AS row_count, @title(cell) AS read_as
FROM @export_cells
WHERE column_name IN ('referee_name', 'referral_source', 'source_category', 'description',
                      'transaction_status', 'transaction_location', 'transaction_type')
GROUP BY table_name, column_name, cell
