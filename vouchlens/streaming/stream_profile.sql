WITH cells AS (
    FROM (SELECT @time(updated_at)::DATE AS update_date, * EXCLUDE update_id FROM referral_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE update_date)))
)
SELECT update_date, column_name,
       count(*) AS row_count,
       count(*) - count(@present(cell)) AS missing_count,
       count(@present(cell)) FILTER (
           column_name IN ('referral_at', 'updated_at') AND @time(cell) IS NULL
           OR column_name IN ('referral_reward_id', 'user_referral_status_id') AND @integer(cell) IS NULL
       ) AS unreadable_count,
       coalesce(max(length(@present(cell))), 0)::INTEGER AS max_chars
FROM cells
GROUP BY update_date, column_name
