WITH counts AS (
    SELECT table_name, column_name, @present(cell) AS value_text, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM @export_cells
    WHERE column_name != 'id' AND table_name NOT IN ('user_referral_statuses', 'referral_rewards')
    GROUP BY 1, 2, 3
)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value_text)::INTEGER
           AS value_rank,
       value_text, row_count, share
FROM counts
WHERE value_text IS NOT NULL
QUALIFY value_rank <= 10
