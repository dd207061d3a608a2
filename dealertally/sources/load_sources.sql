SELECT table_name, feed, TIMESTAMPTZ '2026-05-20 08:00:00+00' AS insert_ts, insert_ts AS update_ts,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 4) AS amount
FROM (
    SELECT 'sales_activity' AS table_name, feed, value AS amount FROM sales_activity
    UNION ALL SELECT 'credits', feed, credit_amount FROM credits
    UNION ALL SELECT 'incentives', feed, incentive_amount FROM incentives
    UNION ALL SELECT 'deposits', feed, deposit_amount FROM deposits
    UNION ALL SELECT 'pricebook', 'ALL', value FROM pricebook
    UNION ALL SELECT 'participants', 'ALL', NULL FROM participants
    UNION ALL SELECT 'pay_periods', 'ALL', NULL FROM pay_periods
    UNION ALL SELECT 'classifiers', 'ALL', NULL FROM classifiers
    UNION ALL SELECT 'category_classifiers', 'ALL', NULL FROM category_classifiers
)
GROUP BY table_name, feed
