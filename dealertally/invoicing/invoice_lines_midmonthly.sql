-- uses: all_invoice_lines
SELECT * EXCLUDE (invoice_type) FROM all_invoice_lines WHERE invoice_type = 'MID_MONTHLY'
