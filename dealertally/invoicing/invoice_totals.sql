-- uses: all_invoice_lines
SELECT period, invoice_no, invoice_type, account_no, count(*) AS line_count,
       round(sum(value), 2)::DECIMAL(28, 2) AS net_total,
       round(sum(value * vat_percent * 0.01), 2)::DECIMAL(28, 2) AS vat_total,
       (net_total + vat_total)::DECIMAL(28, 2) AS gross_total,
       if(net_total >= 0, 'Self Billed Invoice', 'Self Credit') AS title
FROM all_invoice_lines
WHERE invoice_no IS NOT NULL
GROUP BY period, invoice_no, invoice_type, account_no
