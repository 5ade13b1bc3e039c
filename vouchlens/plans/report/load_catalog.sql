SELECT table_name, column_name,
       count(c.kind) AS row_count,
       count(c.kind) - count(cell) AS null_count,
       count(*) FILTER (cell = 'null') AS null_text_count,
       coalesce(sum(length(cell)), 0)::BIGINT AS total_chars,
       coalesce(max(length(cell)), 0)::INTEGER AS max_chars
FROM @export_columns LEFT JOIN @export_cells c USING (table_name, column_name)
GROUP BY ALL
