-- uses: payg_itu_commission, payg_nonitu_commission, payg_rebates, topup_cohort, proposed_commission
-- uses: invoice_lines_monthly, monthly_labels
WITH chosen AS (
    SELECT run_id, period FROM run_triggers JOIN monthly_labels ON period = trim(period_name, ' ')
    WHERE upper(period_type) = 'MONTHLY'
      AND run_id NOT IN (SELECT run_id FROM run_triggers WHERE run_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00')
    ORDER BY run_timestamp NULLS LAST, run_id, period LIMIT 1
), registered_only AS (
    WITH sales_activity AS (FROM main.sales_activity WHERE event_type_id IN (SELECT eventtypeid FROM event_types))
    FROM {dealer_report_amounts}
), reported(report, period, amount) AS (
    SELECT * FROM registered_only
    UNION ALL SELECT 'payg_itu_commission', period, commission_amount FROM payg_itu_commission
    UNION ALL SELECT 'payg_nonitu_commission', period, commission_amount FROM payg_nonitu_commission
    UNION ALL SELECT 'payg_rebates', period, rebate_value FROM payg_rebates
    UNION ALL SELECT 'topup_cohort', period, payout_total FROM topup_cohort
    UNION ALL SELECT 'proposed_commission', period, current_month FROM proposed_commission
    UNION ALL SELECT 'invoice_lines_monthly', period, value FROM invoice_lines_monthly
)
SELECT report, run_id, period, count(reported.period) AS row_count,
       if(report = 'commission_exceptions', NULL, coalesce(sum(amount), 0))::DECIMAL(28, 4) AS amount,
       'Completed' AS status
FROM (
    SELECT *, unnest([
        'dealer_details', 'dealer_statement', 'dealer_summary', 'contract_economics', 'dealer_extract_paym',
        'dealer_extract_payg', 'commission_summary_paym', 'commission_summary_payg', 'commission_exceptions',
        'payg_itu_commission', 'payg_nonitu_commission', 'payg_rebates', 'topup_cohort', 'proposed_commission',
        'invoice_lines_monthly']) AS report
    FROM chosen
) LEFT JOIN reported USING (report, period)
GROUP BY report, run_id, period
