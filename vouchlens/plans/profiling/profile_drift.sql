WITH delivery AS (
    SELECT * EXCLUDE update_id FROM (SELECT DISTINCT * FROM referral_updates)
), cells AS (
    FROM (SELECT false AS is_new, * FROM user_referrals UNION ALL BY NAME SELECT true AS is_new, * FROM delivery)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
), shares AS (
    SELECT column_name, @present(cell) AS shown, bool_and(is_new) AS is_unseen,
           count(*) FILTER (NOT is_new) / nullif((SELECT count(*) FROM user_referrals), 0) AS base_share,
           count(*) FILTER (is_new) / nullif((SELECT count(*) FROM delivery), 0) AS new_share
    FROM cells
    GROUP BY 1, 2
)
SELECT column_name,
       sum(base_share * (shown IS NULL)::INTEGER) AS base_missing_share,
       sum(new_share * (shown IS NULL)::INTEGER) AS new_missing_share,
       count(shown) FILTER (is_unseen) AS unseen_values,
       sum(abs(base_share - new_share)) / 2 AS distance
FROM @export_columns LEFT JOIN shares USING (column_name)
WHERE table_name = 'user_referrals'
GROUP BY ALL
