-- uses: sales, coded_credits, partners, latest_periods, monthly_labels, classifier_lookups
SELECT d.period, printf('%06d', dense_rank() OVER (ORDER BY month_start)) AS payment_run_no,
       genericattribute12 AS partner_id, lastname, genericattribute9 AS payable_ref,
       genericattribute11 AS receivable_ref, genericattribute7 AS vat_location, genericattribute6 AS vat_number,
       genericattribute12 || '200526' AS doc_no, DATE '2026-05-20' AS doc_date,
       if(credit_amount >= 0, 'Self bill Invoice', 'Credit Note') AS doc_type, earning_groups, line_desc,
       c.order_id, line, subline, c.event_type, s.compensation_date, credit_type, credit_amount,
       if(ends_with(c.event_type, 'Back'), 'CLAWBACK', 'PAYMENT') AS payment_type
FROM (SELECT DISTINCT partner_code, period, earning_groups, ga1_line_type_desc AS line_desc FROM deposits) d
JOIN monthly_labels m ON m.period = d.period
JOIN latest_periods v ON v.period = d.period
JOIN partners p ON p.partner_code = d.partner_code
JOIN classifier_lookups k ON k.lookup = 'CREDIT MAPPINGS' AND k.lookup_key = earning_groups
JOIN (SELECT DISTINCT * EXCLUDE (feed) FROM coded_credits) c ON c.partner_code = d.partner_code AND credit_type = k.name
JOIN (SELECT DISTINCT * EXCLUDE (feed) FROM sales) s
  ON s.order_id = c.order_id AND s.line_number = line AND s.subline_number = subline
 AND s.event_type = c.event_type AND s.period = c.period
WHERE s.compensation_date BETWEEN startdate AND enddate
  AND description_code <> 'VOLUME CNT'
  AND type_code NOT IN ('CT_PAYG_ITU', 'CT_PAYG_ITU_EXTRA', 'CT_PAYG_NONITU_TOPUP1_AMOUNT')
  AND upper(trim(data_source, ' ')) NOT IN ('LEGACY', 'BUSINESS PAID')
