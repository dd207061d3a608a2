-- uses: all_invoice_lines
SELECT period, account_no, sum(value)::DECIMAL(28, 4) AS due_amount, 0::DECIMAL(28, 4) AS invoiced_amount,
       0::DECIMAL(28, 4) AS supplemented_amount, NULL::VARCHAR AS last_supplement_no, false AS period_paid,
       sum(value)::DECIMAL(28, 4) AS open_amount
FROM all_invoice_lines WHERE account_no IS NOT NULL GROUP BY period, account_no
