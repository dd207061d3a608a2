-- uses: all_commission_summaries
SELECT * FROM all_commission_summaries
WHERE bus_service_type = 'PAYG' AND period IN ('January 2026 M', 'February 2026 M', 'March 2026 M', 'April 2026 M')
