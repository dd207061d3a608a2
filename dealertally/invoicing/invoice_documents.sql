-- uses: all_invoice_lines, invoice_totals
SELECT period, invoice_no,
       (row_number() OVER (PARTITION BY period, invoice_no ORDER BY
           invoice_type = 'MONTHLY' AND coalesce(trim(line_desc, ' ') ILIKE 'HBB%', false),
           invoice_type = 'MONTHLY' AND coalesce(trim(line_desc, ' ') ILIKE 'MBB%', false),
           line_desc NULLS LAST))::INT AS line_no,
       account_no, title, strftime(invoice_date, '%d/%m/%Y') AS date_text,
       concat_ws(' to ', strftime(period_start_date, '%-d/%-m/%Y'), strftime(period_end_date, '%-d/%-m/%Y'))
           AS sales_period,
       trim(coalesce(COLUMNS('^(partner_name|address.|your_ref|contact|payable_ref|payment_terms|vat_number)$'),
                     ''), ' '),
       trim(coalesce(line_desc, ''), ' ') AS line_text,
       format(if(value < 0, '({:,.2f})', '{:,.2f}'), abs(round(value, 2))) AS amount_text,
       rtrim(rtrim(vat_percent::VARCHAR, '0'), '.') || '%' AS vat_text,
       format(if(gross_total < 0, '({:,.2f})', '{:,.2f}'), abs(gross_total)) AS gross_text
FROM all_invoice_lines JOIN invoice_totals USING (period, invoice_no, invoice_type, account_no)
