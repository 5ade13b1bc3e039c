SELECT table_name, column_name, cell AS written, count(*) AS row_count, @time(cell) AS read_as
FROM @export_cells
WHERE kind = 'time'
GROUP BY table_name, column_name, cell
