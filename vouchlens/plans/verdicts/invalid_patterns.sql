WITH report AS (
    SELECT NOT is_business_logic_valid AS is_invalid,
           list_filter(['referral_source=' || referral_source,
                        'referral_source_category=' || referral_source_category,
                        'referrer_homeclub=' || referrer_homeclub,
                        'transaction_location=' || transaction_location,
                        'transaction_status=' || transaction_status,
                        'transaction_type=' || transaction_type], lambda item: item IS NOT NULL) AS items
    FROM @referral_report_corrected
), subsets AS (
    SELECT is_invalid, list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM report)
), patterns AS (
    SELECT chosen, count(*) AS row_count, count(*) FILTER (is_invalid) AS invalid_rows,
           (SELECT count(*) FROM report) AS all_rows, (SELECT count(*) FROM report WHERE is_invalid) AS all_invalid
    FROM subsets
    GROUP BY chosen
)
SELECT array_to_string(chosen, ' & ') AS pattern, len(chosen)::INTEGER AS item_count, row_count, invalid_rows,
       (invalid_rows / row_count) / (all_invalid / all_rows) AS lift
FROM patterns
WHERE invalid_rows >= 3 AND invalid_rows >= 0.005 * all_invalid
  AND invalid_rows * all_rows >= 1.2 * row_count * all_invalid
