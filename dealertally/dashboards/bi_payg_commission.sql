-- uses: payg_itu_commission, payg_nonitu_commission, last_six_months
SELECT * FROM (SELECT 'ITU' AS scheme, * FROM payg_itu_commission
               UNION ALL SELECT 'Non-ITU', * FROM payg_nonitu_commission)
JOIN last_six_months USING (period)
