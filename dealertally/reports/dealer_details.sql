-- uses: sales, coded_credits, lob_mapping, partners
WITH payable AS (
    SELECT *,
           CASE WHEN regexp_full_match(type_code, 'CT_(ADVANCE(_BACK)?_ADJ|MANUAL_PAYMENT|VOLUME_ADJ'
                                                  || '|(MANUAL_ADJ|VOLUME_ADJ_BP)(_MBB|_HBB)?)') THEN 'adjustment'
                WHEN type_code LIKE 'CT%ADDON%' THEN 'addon' ELSE 'connection' END AS dated_as
    FROM coded_credits
    WHERE description_code <> 'VOLUME CNT'
      AND type_code NOT IN ('CT_PAYG_ITU', 'CT_PAYG_ITU_EXTRA', 'CT_PAYG_NONITU_TOPUP1_AMOUNT')
)
SELECT order_id, line_number, subline_number, event_type, period,
       v.startdate AS period_start_date, v.enddate - 1 AS period_end_date,
       order_id || '/' || line_number AS connection_id,
       if(dated_as = 'connection', accounting_date, NULL) AS connection_dt, disconnection_dt, reason_code,
       if(dated_as = 'adjustment', s.compensation_date, NULL) AS adjustment_date,
       if(dated_as = 'addon', accounting_date, NULL) AS addon_date,
       if(event_code = 'ET_PAYG_NONITU', s.compensation_date, NULL) AS topup_date,
       s.partner_code, p.lastname AS partner_name, lob, bus_service_type, business_type, service_type,
       contract_type, commitment_type, tenure, product_code, product_desc, tariff_code, tariff_desc,
       addon_name, addon_value, imei1, imei2, iccid, msisdn, portin_msisdn,
       trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, bill_to_cust_id, customer_status,
       sold_by_dealer_code, channel, channel_name, data_source, txn_ref_no, adhoc_trans,
       credit_type, credit_name, credit_amount,
       CASE event_code WHEN 'ET_PAYG_NONITU' THEN (line_number = 1)::INT
                       WHEN 'ET_CONN_UPFR' THEN (description_code = 'ACQUISITION')::INT
                       WHEN 'ET_CONN_UPFR_BACK' THEN -(description_code = 'ACQUISITION')::INT
                       ELSE 0 END AS connections,
       c.compensation_date, accounting_date, s.value AS sale_value, plan_desc, device_desc, product_group,
       customer_type, tariff_price, discount_type, mrc, mrc_less_vat, triple_net,
       gn4_contract_active_duration_in_months AS targeted_mrc, gn1_cohort_id AS partner_margin,
       gn6_paid_for_contract_duration AS device_cost, comments,
       week(DATE '2026-05-20')::INT AS week_in_year, TIMESTAMPTZ '2026-05-20 08:00:00+00' AS modified_ts
FROM payable c
JOIN sales s USING (order_id, line_number, subline_number, event_type, period)
JOIN lob_mapping USING (event_type, credit_type)
LEFT JOIN partners p ON p.partner_code = c.partner_code
LEFT JOIN pay_periods v ON v.name = period
WHERE upper(trim(data_source, ' ')) IS DISTINCT FROM 'LEGACY'
