SELECT table_name, column_name, cell AS written, count(*) AS row_count, @flag(cell) AS read_as
FROM @export_cells
WHERE kind = 'flag'
GROUP BY table_name, column_name, cell
