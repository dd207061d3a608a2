-- uses: commission_exceptions
SELECT period, order_id, line_number, subline_number, bill_to_cust_id, msisdn, partner_code, partner_name,
       tariff_code, tariff_desc, product_code AS device_id, product_desc AS device_desc, accounting_date,
       disconnection_dt, disconnect_reason, iccid, imei1, imei2, addon_value AS price_modifier,
       COLUMNS('(.*)_missing') AS '\1_missing_in_pb'
FROM commission_exceptions
