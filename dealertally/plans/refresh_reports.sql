-- uses: dealer_summary, contract_economics, commission_exceptions, payg_itu_commission, payg_nonitu_commission
-- uses: payg_rebates, topup_cohort, proposed_commission
WITH built(report, period) AS (
    SELECT unnest(['dealer_summary', 'contract_economics', 'commission_exceptions', 'payg_rebates', 'topup_cohort']),
           period
    FROM (SELECT period FROM sales_activity UNION SELECT period FROM credits)
    UNION SELECT unnest(['payg_itu_commission', 'payg_nonitu_commission']), period FROM deposits
    UNION SELECT 'proposed_commission', period FROM incentives
), reported(report, period, n, amount) AS (
    SELECT 'dealer_summary', period, 1, subtotal_total FROM dealer_summary
    UNION ALL SELECT 'contract_economics', period, 1, commission FROM contract_economics
    UNION ALL SELECT 'commission_exceptions', period, 1, NULL FROM commission_exceptions
    UNION ALL SELECT 'payg_itu_commission', period, 1, commission_amount FROM payg_itu_commission
    UNION ALL SELECT 'payg_nonitu_commission', period, 1, commission_amount FROM payg_nonitu_commission
    UNION ALL SELECT 'payg_rebates', period, 1, rebate_value FROM payg_rebates
    UNION ALL SELECT 'topup_cohort', period, 1, payout_total FROM topup_cohort
    UNION ALL SELECT 'proposed_commission', period, 1, current_month FROM proposed_commission
    UNION ALL SELECT report, period, 0, NULL FROM built
)
SELECT report, period, TIMESTAMPTZ '2026-05-20 08:00:00+00' AS built_at, sum(n)::BIGINT AS row_count,
       if(report = 'commission_exceptions', NULL, coalesce(sum(amount), 0))::DECIMAL(28, 4) AS amount
FROM reported GROUP BY report, period
