SELECT table_name, period, 0::BIGINT AS unchanged_rows, count(*) AS added_rows, 0::BIGINT AS removed_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 4) AS amount_change, count(DISTINCT partner_code) AS partners_changed,
       true AS needs_rerun
FROM (
    SELECT 'credits' AS table_name, period, partner_code, credit_amount AS amount FROM credits
    UNION ALL SELECT 'sales_activity', period, generic_attribute_20, value FROM sales_activity
    UNION ALL SELECT 'incentives', period, partner_code, incentive_amount FROM incentives
    UNION ALL SELECT 'deposits', period, partner_code, deposit_amount FROM deposits
)
GROUP BY table_name, period
