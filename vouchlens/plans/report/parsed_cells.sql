-- The cells of time, integer and flag columns, and whether each can be read.
SELECT *,
       CASE kind WHEN 'time' THEN @time(cell) IS NOT NULL
                 WHEN 'integer' THEN @integer(cell) IS NOT NULL
                 ELSE @flag(cell) IS NOT NULL END AS is_readable
FROM @export_cells
WHERE kind IN ('time', 'integer', 'flag')
