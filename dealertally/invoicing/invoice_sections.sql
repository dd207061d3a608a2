-- uses: invoice_lines_monthly, invoice_totals
WITH sections AS (
    SELECT period, invoice_no,
           CASE WHEN trim(line_desc, ' ') ILIKE 'MBB%' THEN 2 WHEN trim(line_desc, ' ') ILIKE 'HBB%' THEN 3
                ELSE 1 END AS place,
           count(*) AS line_count, round(sum(value), 2)::DECIMAL(28, 2) AS net_total,
           round(sum(value * vat_percent * 0.01), 2)::DECIMAL(28, 2) AS vat_total
    FROM invoice_lines_monthly
    GROUP BY ALL
)
SELECT period, invoice_no, ['OTHER', 'MBB', 'HBB'][place] AS section,
       (row_number() OVER (PARTITION BY period, invoice_no ORDER BY place))::INT AS section_no,
       s.line_count, s.net_total, s.vat_total, (s.net_total + s.vat_total)::DECIMAL(28, 2) AS gross_total,
       t.gross_total AS invoice_gross
FROM sections s JOIN invoice_totals t USING (period, invoice_no)
