-- uses: midmonthly_close_run, approved_invoice_manifest, invoice_documents, mid_monthly_labels
WITH listed AS (
    SELECT document_name, 'TRIGGER' AS origin, period, invoice_no, file_sequence FROM midmonthly_close_run
    UNION ALL SELECT document_name, 'APPROVAL', period, invoice_no, file_sequence FROM approved_invoice_manifest
), latest AS (
    SELECT month_start, max(file_sequence::INTEGER) AS latest_seq
    FROM midmonthly_close_run JOIN mid_monthly_labels USING (period) GROUP BY month_start
)
SELECT document_name, line_no, origin, period, invoice_no, file_sequence, account_no, title, date_text, sales_period,
       partner_name, line_text, amount_text, vat_text, gross_text, 'Y' AS status, latest_seq
FROM listed JOIN invoice_documents USING (period, invoice_no)
LEFT JOIN mid_monthly_labels USING (period) LEFT JOIN latest USING (month_start)
