SELECT order_id, line_number, subline_number, event_type_id AS event_type, period, feed, accounting_date,
       compensation_date, value, number_of_units, unit_value, channel, alternate_order_number, data_source,
       discount_type, comments, bill_to_cust_id,
       generic_attribute_1 AS tariff_code, generic_attribute_2 AS tariff_desc,
       generic_attribute_4 AS reason_text, generic_attribute_5 AS reason_code,
       generic_attribute_6 AS equipment_source, generic_attribute_7 AS recharge_key,
       generic_attribute_9 AS product_code, generic_attribute_10 AS product_desc,
       generic_attribute_11 AS product_group, generic_attribute_15 AS customer_type,
       generic_attribute_20 AS partner_code, generic_attribute_21 AS site_name,
       generic_attribute_22 AS service_type, generic_attribute_23 AS contract_type,
       generic_attribute_24 AS commitment_type, generic_attribute_25 AS txn_ref_no,
       generic_attribute_26 AS recharge_method, generic_attribute_27 AS channel_name,
       generic_attribute_28 AS customer_status,
       generic_number_1 AS tenure, generic_number_4 AS tariff_price, generic_number_6 AS addon_value,
       generic_date_6 AS disconnection_dt, generic_boolean_5 AS adhoc_trans,
       extended_attribute_1 AS first_name, extended_attribute_2 AS last_name, extended_attribute_3 AS iccid,
       extended_attribute_4 AS imei1, extended_attribute_5 AS imei2, extended_attribute_6 AS msisdn,
       extended_attribute_7 AS portin_msisdn, extended_attribute_8 AS plan_desc,
       extended_attribute_9 AS device_desc, extended_attribute_10 AS addon_name,
       extended_attribute_12 AS sold_by_dealer_code, extended_attribute_14 AS mrc,
       extended_attribute_15 AS mrc_less_vat, extended_attribute_16 AS triple_net,
       upper(trim(event_type_id, ' ')) AS event_code
FROM sales_activity
