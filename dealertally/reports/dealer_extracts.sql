-- uses: dealer_statement, monthly_labels
SELECT period,
       'DEALER_DETAILED_STATEMENT_' || bus_service_type || strftime(month_start, '_%m%Y_0001.csv') AS file_name,
       partner_code, partner_name, bus_service_type, connection_id, connection_dt, disconnection_dt, reason_code,
       adjustment_date, addon_date, imei1, imei2, topup_date, txn_ref_no, event_type, iccid, msisdn, portin_msisdn,
       product_code, product_desc, 'DEALERTALLY' AS source, tariff_code, tariff_desc, tenure, addon_name,
       first_name, last_name, sold_by_dealer_code, comments, connections, total_payment,
       list_sum([0, tariff_bonus, mrcsubsidy_bonus, mrcshare_bonus])::DECIMAL(28, 4) AS tariff_bonus,
       promotion_bonus AS device_bonus,
       list_sum([0, addon_bonus, addon_mrcshare_bonus, addon_subsidy_bonus])::DECIMAL(28, 4) AS addon_bonus,
       usim_bonus, topup_bonus, revshare_bonus, rebate_bonus, advance_bonus, misc_bonus
FROM dealer_statement JOIN monthly_labels USING (period)
WHERE total_payment <> 0 AND data_source NOT IN ('Legacy', 'Business Paid')
