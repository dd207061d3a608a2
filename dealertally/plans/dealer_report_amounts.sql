-- uses: dealer_details, dealer_statement, dealer_summary, contract_economics, dealer_extracts
-- uses: all_commission_summaries, commission_exceptions
SELECT 'dealer_details' AS report, period, credit_amount AS amount FROM dealer_details
UNION ALL SELECT 'dealer_statement', period, total_payment FROM dealer_statement
UNION ALL SELECT 'dealer_summary', period, subtotal_total FROM dealer_summary
UNION ALL SELECT 'contract_economics', period, commission FROM contract_economics
UNION ALL SELECT 'dealer_extract_' || lower(bus_service_type), period, total_payment
          FROM dealer_extracts WHERE bus_service_type IN ('PAYM', 'PAYG')
UNION ALL SELECT 'commission_summary_' || lower(bus_service_type), period, total_payment FROM all_commission_summaries
UNION ALL SELECT 'commission_exceptions', period, NULL FROM commission_exceptions
