WITH typed AS (
    SELECT table_name, column_name, kind,
           CASE WHEN kind IN ('serial', 'integer') THEN @number(cell) END AS number,
           CASE kind WHEN 'text' THEN @present(cell)
                     WHEN 'time' THEN strftime(@time(cell), '%Y-%m-%d %H:%M:%S.%f')
                     WHEN 'flag' THEN @flag(cell)::VARCHAR
                     ELSE rtrim(rtrim(number::VARCHAR, '0'), '.') END AS shown
    FROM @export_cells
)
SELECT table_name, column_name,
       CASE e.kind WHEN 'text' THEN 'string' WHEN 'time' THEN 'timestamp' WHEN 'flag' THEN 'boolean'
                   ELSE 'numeric' END AS data_type,
       count(t.kind) AS total_rows,
       count(t.kind) - count(shown) AS null_count,
       count(DISTINCT shown) AS distinct_count,
       any_value(shown ORDER BY number, shown) FILTER (e.kind != 'text') AS min_value,
       any_value(shown ORDER BY number DESC, shown DESC) FILTER (e.kind != 'text') AS max_value
FROM @export_columns e LEFT JOIN typed t USING (table_name, column_name)
GROUP BY ALL
