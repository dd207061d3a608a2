-- uses: all_invoice_lines
SELECT * FROM all_invoice_lines
