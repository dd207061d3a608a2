-- uses: mid_monthly_labels, invoice_totals
WITH runs AS (
    SELECT * FROM run_triggers JOIN mid_monthly_labels ON period = trim(period_name, ' ')
    WHERE upper(period_type) = 'MID MONTHLY'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_timestamp NULLS LAST, period) = 1
), numbered AS (
    SELECT *, printf('%04d', row_number() OVER (PARTITION BY month_start ORDER BY run_timestamp NULLS LAST, run_id))
                  AS file_sequence
    FROM runs WHERE period IN (SELECT period FROM invoice_totals)
)
SELECT run_id, invoice_no, period, account_no, file_sequence,
       'MID_MONTHLY_INVOICE_PDF_' || account_no || '_' || document_code || '_' || file_sequence || '.pdf'
           AS document_name,
       gross_total
FROM numbered JOIN invoice_totals USING (period)
