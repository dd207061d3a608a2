-- uses: next_approval, ap_payment_lines, invoice_totals
SELECT invoice_no, period, source_file, file_sequence, '000001' AS payment_run_number,
       'AP_COMMISSION_PAYMENTS_000001.dat' AS file_name, count(*) AS payment_lines,
       sum(line_amount)::DECIMAL(28, 4) AS paid_amount, gross_total AS invoice_gross, 'Y' AS processed
FROM ap_payment_lines JOIN next_approval USING (period) LEFT JOIN invoice_totals USING (period, invoice_no)
GROUP BY ALL
