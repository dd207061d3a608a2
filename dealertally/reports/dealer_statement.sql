-- uses: typed_details
WITH lines AS (
    SELECT order_id, line_number, subline_number, event_type, period, period_start_date, period_end_date,
           connection_id, connection_dt, disconnection_dt, reason_code, adjustment_date, addon_date, topup_date,
           partner_code, partner_name, lob, bus_service_type, business_type, service_type, contract_type,
           commitment_type, tenure, product_code, product_desc, tariff_code, tariff_desc, addon_name,
           addon_value, imei1, imei2, iccid, msisdn, portin_msisdn, first_name, last_name, bill_to_cust_id,
           customer_status, sold_by_dealer_code, channel, channel_name, data_source, txn_ref_no, adhoc_trans,
           max(credit_amount) FILTER (is_tariff AND NOT is_addon) AS tariff_bonus,
           max(credit_amount) FILTER (is_device OR is_renewal) AS promotion_bonus,
           max(credit_amount) FILTER (is_share AND NOT is_addon) AS mrcshare_bonus,
           max(credit_amount) FILTER (device_credit = 'SUBSIDY') AS mrcsubsidy_bonus,
           max(credit_amount) FILTER (is_addon AND device_credit = '') AS addon_bonus,
           max(credit_amount) FILTER (device_credit = 'ADDON_MRCSHARE') AS addon_mrcshare_bonus,
           max(credit_amount) FILTER (device_credit = 'ADDON_SUBSIDY') AS addon_subsidy_bonus,
           max(credit_amount) FILTER (is_advance) AS advance_bonus,
           max(credit_amount) FILTER (t GLOB 'CT*USIM*') AS usim_bonus,
           max(credit_amount) FILTER (is_manual) AS misc_bonus,
           max(credit_amount) FILTER (t GLOB 'CT_VOLUME_ADJ*') AS volume_bonus,
           max(credit_amount) FILTER (t = 'CT_CMHA_TACTICAL') AS tactical_bonus,
           max(credit_amount) FILTER (t = 'CT_PAYG_NONITU_TOPUP1') AS topup_bonus,
           max(credit_amount) FILTER (t = 'CT_PAYG_NONITU_REVSHARE') AS revshare_bonus,
           max(credit_amount) FILTER (is_rebate) AS rebate_bonus,
           sum(credit_amount)::DECIMAL(28, 4) AS total_payment,
           max(connections) AS connections, max(comments) AS comments
    FROM typed_details
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(addon_name, addon_value::VARCHAR) AS addon_name), 0 AS is_posted, 0 AS is_finalized,
       TIMESTAMPTZ '2026-05-20 08:00:00+00' AS modified_ts
FROM lines
