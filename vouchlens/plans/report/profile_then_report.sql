WITH profile AS @profile_catalog,
input AS (SELECT sum(total_rows)::BIGINT FROM (SELECT DISTINCT table_name, total_rows FROM profile))
SELECT 'profile' AS stage, 1 AS stage_no, (FROM input) AS rows_read, count(*) AS rows_written,
       count(*) FILTER (null_count > 0) AS rows_flagged
FROM profile
UNION ALL
SELECT 'report', 2, (FROM input), count(*), count(*) FILTER (NOT is_business_logic_valid) FROM @referral_report
