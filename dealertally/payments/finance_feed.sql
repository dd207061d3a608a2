-- uses: outbound_credits
SELECT payment_run_no, 'IP_' || partner_id AS participant_id, receivable_ref AS ar_customer_number,
       payable_ref AS ap_supplier_number, lastname AS participant_name,
       if(vat_location IS NULL, 'N', 'Y') AS vat_status, vat_number, doc_no,
       strftime(doc_date, '%Y%m%d') AS doc_date, doc_type, earning_groups AS doc_line_type,
       line_desc AS doc_line_text, order_id, line, subline, event_type,
       strftime(compensation_date, '%Y%m%d') AS compensation_date, credit_type, earning_groups AS earnings_group,
       credit_amount AS payment_value_exvat, payment_type, TIMESTAMPTZ '2026-05-20 08:00:00+00' AS insert_ts
FROM outbound_credits
