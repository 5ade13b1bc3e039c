WITH classed AS (
    SELECT table_name, column_name,
           CASE WHEN @present(cell) IS NULL THEN 'missing'
                WHEN regexp_full_match(cell, ' *[+-]?\d+ *') THEN 'whole'
                WHEN regexp_full_match(cell, ' *[+-]?\d+\.\d+ *') THEN 'decimal'
                WHEN lower(trim(cell, ' ')) IN ('true', 'false') THEN 'boolean'
                WHEN @time(cell) IS NOT NULL THEN 'time'
                ELSE 'other' END AS class
    FROM @export_cells
), counts AS (
    SELECT table_name, column_name,
           count(*) FILTER (class = 'missing') AS missing_count,
           count(*) FILTER (class = 'whole') AS whole_count,
           count(*) FILTER (class = 'decimal') AS decimal_count,
           count(*) FILTER (class = 'boolean') AS boolean_count,
           count(*) FILTER (class = 'time') AS time_count,
           count(*) FILTER (class = 'other') AS other_count,
           nullif(count(*) FILTER (class != 'missing'), 0) AS n
    FROM @export_columns LEFT JOIN classed USING (table_name, column_name)
    GROUP BY ALL
)
SELECT * EXCLUDE n,
       CASE n WHEN whole_count THEN 'bigint' WHEN whole_count + decimal_count THEN 'double'
              WHEN boolean_count THEN 'boolean' WHEN time_count THEN 'timestamp' ELSE 'string' END AS strict_type,
       CASE WHEN whole_count >= 0.95 * n THEN 'bigint' WHEN whole_count + decimal_count >= 0.95 * n THEN 'double'
            WHEN boolean_count >= 0.95 * n THEN 'boolean' WHEN time_count >= 0.95 * n THEN 'timestamp'
            ELSE 'string' END AS likely_type
FROM counts
