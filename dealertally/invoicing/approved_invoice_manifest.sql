-- uses: approval_subjects, period_calendar, invoice_totals
WITH newest AS (
    SELECT period_name AS period, source_file, file_sequence,
           concat(month_code, week, '_', file_sequence, '_APPROVED_20260520.pdf') AS ending
    FROM approval_subjects JOIN period_calendar ON label = period
    QUALIFY row_number() OVER (
        PARTITION BY period_name ORDER BY mail_received_time DESC NULLS LAST, source_file DESC, landed_ts DESC) = 1
)
SELECT period, invoice_no, invoice_type, account_no, source_file, file_sequence,
       invoice_type || '_INVOICE_PDF_' || account_no || '_' || ending AS document_name,
       invoice_type || '_INVOICE_PDF_' || ending AS bundle_name, gross_total
FROM invoice_totals JOIN newest USING (period)
