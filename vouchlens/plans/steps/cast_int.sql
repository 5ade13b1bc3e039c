SELECT table_name, column_name, cell AS written, count(*) AS row_count, @integer(cell) AS read_as
FROM @export_cells
WHERE kind = 'integer'
GROUP BY table_name, column_name, cell
