WITH report AS @judged_rows,
dates AS (
    SELECT as_of::DATE AS as_of_date,
           (SELECT count(*) FROM report WHERE valid_until > as_of) AS valid_rows,
           (SELECT count(*) FROM report WHERE valid_until <= as_of) AS invalid_rows
    FROM generate_series(TIMESTAMP '2024-07-15', TIMESTAMP '2025-07-15', INTERVAL 1 MONTH) series(as_of)
)
SELECT *, coalesce(lag(valid_rows) OVER (ORDER BY as_of_date) - valid_rows, 0) AS lapsed_rows FROM dates
