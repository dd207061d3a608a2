-- uses: sales
SELECT c.period, s.order_id, alternate_order_number, s.partner_code, site_name, s.compensation_date,
       tariff_code AS pack_code, tariff_desc AS pack_desc, unit_value AS rrp_ex_vat, credit_amount AS rebate_rate,
       if(credit_amount <> 0, if(credit_output_name ILIKE '%ENHANCED%', 'Y', 'N'), NULL) AS enhanced_flag,
       max(line_number) AS line_number, max(subline_number) AS subline_number, max(s.event_type) AS event_type_id,
       max(credit_output_name) AS credit_output_name, sum(number_of_units)::BIGINT AS shipment_qty,
       sum(unit_value)::DECIMAL(28, 4) AS gross_rrp_value, sum(credit_amount)::DECIMAL(28, 4) AS rebate_value
FROM credits c
LEFT JOIN sales s ON s.feed = c.feed AND s.order_id = c.order_id AND s.line_number = c.line
                 AND s.subline_number = c.subline AND s.event_type = c.event_type AND s.period = c.period
WHERE c.feed = 'PAYG' AND c.period IS NOT NULL
  AND regexp_full_match(upper(credit_output_name), ' *CR_MCAL_IP_PAYG_ITU(_ENHANCED)?_REBATE *')
GROUP BY ALL
