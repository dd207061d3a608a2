-- uses: sales, partners
SELECT DISTINCT period, order_id, line_number, subline_number, event_type AS event_type_id, accounting_date,
       compensation_date, data_source, channel, service_type, contract_type, commitment_type, equipment_source,
       'LT_MCAL_' || CASE
           WHEN upper(event_type) GLOB 'ET_PAYG_*' THEN 'PAYG_Pricebook'
           WHEN CASE upper(event_type) WHEN 'ET_CONN_UPFR' THEN true
                                       WHEN 'ET_CONN_UPFR_BACK' THEN disconnection_dt IS NOT NULL
                                       WHEN 'ET_BILL_INVO' THEN service = 'MBB' END
           THEN CASE upper(commitment_type) WHEN 'NEW CONTRACT' THEN new_name WHEN 'UPGRADE' THEN upgrade_name END
       END AS lookup_name,
       partner_code, lastname AS partner_name, tariff_code, tariff_desc, product_code, product_desc, tenure,
       addon_value, bill_to_cust_id, iccid, imei1, imei2, msisdn, disconnection_dt,
       concat(reason_code, ' - ', reason_text) AS disconnect_reason
FROM sales s
LEFT JOIN partners USING (partner_code)
LEFT JOIN (VALUES ('VOICE', 'DEVICE', 'CVHA_HandsetBonus_NEW', 'CVHA_HandsetBonus_UPG'),
                  ('VOICE', 'SIMO', 'CVSA_NEW', 'CVSA_UPG'),
                  ('MBB', 'DEVICE', 'CMHA_NEW', 'CMHU_UPG'),
                  ('MBB', 'SIMO', 'CMSA_NEW', 'CMSU_UPG')) books(service, contract, new_name, upgrade_name)
       ON service = upper(service_type) AND contract = upper(contract_type)
WHERE upper(data_source) NOT IN ('LEGACY', 'BUSINESS PAID')
  AND (regexp_full_match(upper(event_type), 'ET_(CONN_UPFR|BILL_INVO|TRUEUP|PAYG_NONITU|PAYG_(NON)?ITU_SHIPMENT)')
       OR upper(event_type) = 'ET_CONN_UPFR_BACK' AND NOT EXISTS (
           SELECT 1 FROM credits c
           WHERE c.order_id = s.order_id AND c.line = s.line_number AND c.subline = s.subline_number
             AND c.event_type = s.event_type AND c.period = s.period
             AND NOT regexp_full_match(upper(credit_type), 'CT_PAYG_(ITU|NONITU_TOPUP[12]?_AMOUNT)')))
