-- uses: invoice_totals, monthly_labels
SELECT period, '0001' AS file_sequence, invoice_no, account_no,
       'MONTHLY_INVOICE_PDF_' || account_no || '_' || document_code || '_0001.pdf' AS document_name,
       'MONTHLY_INVOICE_PDF_' || document_code || '_0001.pdf' AS bundle_name, 'Y' AS status
FROM invoice_totals JOIN monthly_labels USING (period)
