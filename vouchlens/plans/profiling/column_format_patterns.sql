SELECT table_name, column_name,
       regexp_replace(regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
           AS pattern,
       count(*) AS row_count,
       count(*) FILTER (NOT is_readable) AS unreadable_count,
       min(cell) AS example
FROM @parsed_cells
WHERE cell IS NOT NULL
GROUP BY ALL
