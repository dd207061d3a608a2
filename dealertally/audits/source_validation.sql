-- uses: sales, coded_credits, partners
WITH facts(table_name, partner_code, period, amount, key, content) AS (
    SELECT 'sales_activity', partner_code, period, value,
           order_id || chr(1) || line_number || chr(1) || subline_number || chr(1) || event_type || chr(1) || period,
           to_json(t)::VARCHAR
    FROM (SELECT * EXCLUDE (feed) FROM sales) t
    UNION ALL
    SELECT 'credits', partner_code, period, credit_amount,
           order_id || chr(1) || line_number || chr(1) || subline_number || chr(1) || event_type || chr(1) || period,
           to_json(t)::VARCHAR
    FROM (SELECT * EXCLUDE (feed) FROM coded_credits) t
    UNION ALL
    SELECT 'incentives', partner_code, period, incentive_amount, NULL, to_json(t)::VARCHAR
    FROM (SELECT * EXCLUDE (feed) FROM incentives) t
    UNION ALL
    SELECT 'deposits', partner_code, period, deposit_amount, NULL, to_json(t)::VARCHAR
    FROM (SELECT * EXCLUDE (feed) FROM deposits) t
), sale_keys AS (
    SELECT key, count(DISTINCT content) AS variants FROM facts WHERE table_name = 'sales_activity' GROUP BY key
), counts AS (
    SELECT table_name, count(content) AS total_rows,
           total_rows - count(p.partner_code) AS unknown_partner,
           total_rows - count(v.name) AS unknown_period,
           total_rows - count(amount) AS null_amount,
           total_rows - count(DISTINCT content) AS repeated_row,
           if(table_name IN ('sales_activity', 'credits'), total_rows - count(f.key), NULL) AS null_key,
           if(table_name = 'sales_activity', count(*) FILTER (variants > 1), NULL) AS conflicting_key,
           if(table_name = 'credits', count(f.key) - count(variants), NULL) AS no_sale
    FROM (SELECT unnest(['sales_activity', 'credits', 'incentives', 'deposits']) AS table_name)
    LEFT JOIN facts f USING (table_name)
    LEFT JOIN partners p ON p.partner_code = f.partner_code
    LEFT JOIN (SELECT DISTINCT name FROM pay_periods) v ON v.name = f.period
    LEFT JOIN sale_keys k ON k.key = f.key
    GROUP BY table_name
)
SELECT table_name, rule, bad_rows, total_rows
FROM counts UNPIVOT (bad_rows FOR rule IN (
    unknown_partner, unknown_period, null_amount, repeated_row, null_key, conflicting_key, no_sale))
