-- uses: invoice_totals, partners
SELECT period, account_no, false AS period_paid, invoice_no, DATE '2026-05-20' AS invoice_date,
       lastname AS partner_name, line_count, net_total, vat_total, gross_total, NULL::DECIMAL(28, 4) AS paid_amount,
       0::DECIMAL(28, 2) AS unbilled_amount
FROM invoice_totals JOIN partners ON partner_code = account_no
