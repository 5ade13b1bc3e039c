WITH stacked AS (
    SELECT 'lineitem' AS table_name, COLUMNS(*)::VARCHAR FROM lineitem
    UNION ALL BY NAME SELECT 'orders' AS table_name, COLUMNS(*)::VARCHAR FROM orders
    UNION ALL BY NAME SELECT 'events' AS table_name, COLUMNS(*)::VARCHAR FROM events
), cells AS (
    FROM stacked UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), layout AS (
    SELECT table_name, column_name, ordinal_position AS column_no,
           CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
                ELSE 'numeric' END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('lineitem', 'orders', 'events')
), typed AS (
    SELECT layout.*, cells.table_name AS counted,
           CASE WHEN data_type != 'numeric' THEN cell WHEN cell = '-0.0' THEN '0.0'
                WHEN cell NOT LIKE '%nan' THEN cell END AS shown
    FROM layout LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, column_no, data_type,
       count(counted) AS total_rows,
       count(counted) - count(shown) AS null_count,
       count(DISTINCT shown) AS distinct_count,
       min(CASE WHEN data_type = 'numeric' THEN shown::DOUBLE END) AS min_number,
       max(CASE WHEN data_type = 'numeric' THEN shown::DOUBLE END) AS max_number,
       min(CASE WHEN data_type = 'timestamp' THEN shown::TIMESTAMP END) AS min_time,
       max(CASE WHEN data_type = 'timestamp' THEN shown::TIMESTAMP END) AS max_time
FROM typed
GROUP BY ALL
