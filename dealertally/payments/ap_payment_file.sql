-- uses: ap_payment_lines, latest_periods
WITH entries AS (
    SELECT * EXCLUDE (line_amount), sum(line_amount)::DECIMAL(28, 4) AS line_amount FROM ap_payment_lines GROUP BY ALL
), numbered AS (
    SELECT e.* REPLACE (round(invoice_amount, 2)::DECIMAL(28, 2) AS invoice_amount),
           if(e.invoice_amount > 0, 'Standard', 'Credit') AS invoice_type,
           printf('%06d', dense_rank() OVER (ORDER BY enddate NULLS LAST, period)) AS payment_run_number
    FROM entries e JOIN latest_periods USING (period)
)
SELECT payment_run_number, 'AP_COMMISSION_PAYMENTS_' || payment_run_number || '.dat' AS file_name, period,
       invoice_no, invoice_type, payable_ref, vendor_name, invoice_amount, line_number, line_amount, line_desc,
       gl_code,
       array_to_string([regexp_replace(coalesce(f, ''), '[~\\\r\n]', '\\\0', 'g') FOR f IN [
           invoice_no, invoice_type, '2026-05-20', NULL, NULL, payable_ref, vendor_name, 'COMMISSIONS',
           invoice_amount::VARCHAR, 'GBP', 'Commissions_' || period, payment_run_number, line_number::VARCHAR,
           'ITEM', line_amount::VARCHAR, line_desc, 'Standard', gl_code]], '~') AS record
FROM numbered
