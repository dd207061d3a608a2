-- uses: invoice_totals, ap_payment_lines
SELECT period, invoice_no, net_total AS invoiced, paid,
       (coalesce(paid, 0) - coalesce(net_total, 0))::DECIMAL(28, 2) AS difference,
       coalesce(uncoded, 0)::DECIMAL(28, 4) AS uncoded_amount,
       CASE WHEN paid IS NULL THEN 'NOT_PAID' WHEN net_total IS NULL THEN 'NOT_INVOICED'
            WHEN difference = 0 THEN 'AGREED' ELSE 'DIFFERENT' END AS status
FROM invoice_totals
FULL JOIN (
    SELECT period, invoice_no, round(sum(coalesce(line_amount, 0)), 2)::DECIMAL(28, 2) AS paid,
           sum(line_amount) FILTER (gl_code IS NULL) AS uncoded
    FROM ap_payment_lines GROUP BY ALL
) USING (period, invoice_no)
