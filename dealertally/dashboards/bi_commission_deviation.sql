-- uses: proposed_commission, last_six_months
SELECT partner_code, period, partner_name, current_month,
       month_1, (current_month - month_1)::DECIMAL(28, 4) AS deviation_1,
       if(current_month = 0, 9999.99, deviation_1::DOUBLE / current_month::DOUBLE * 100) AS deviation_pct_1,
       month_2, (current_month - month_2)::DECIMAL(28, 4) AS deviation_2,
       if(current_month = 0, 9999.99, deviation_2::DOUBLE / current_month::DOUBLE * 100) AS deviation_pct_2,
       month_3, (current_month - month_3)::DECIMAL(28, 4) AS deviation_3,
       if(current_month = 0, 9999.99, deviation_3::DOUBLE / current_month::DOUBLE * 100) AS deviation_pct_3,
       ytd, invoice_count
FROM proposed_commission JOIN last_six_months USING (period)
