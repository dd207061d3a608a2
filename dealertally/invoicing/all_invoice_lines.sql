-- uses: single_deposits, classifier_lookups, partners, latest_periods, monthly_labels, mid_monthly_labels
SELECT invoice_type, period, p.partner_code AS account_no, ga1_line_type_desc AS line_desc,
       startdate AS period_start_date, enddate - 1 AS period_end_date,
       genericattribute12 || '200526' AS invoice_no, DATE '2026-05-20' AS invoice_date, lastname AS partner_name,
       genericattribute1 AS address1, genericattribute2 AS address2, genericattribute3 AS address3,
       genericattribute4 AS address4, genericattribute5 AS address5, genericattribute8 AS your_ref,
       genericattribute13 AS contact, genericattribute9 AS payable_ref, genericattribute10 AS payment_terms,
       genericattribute6 AS vat_number, sum(coalesce(deposit_amount, 0))::DECIMAL(28, 4) AS value,
       coalesce(genericnumber1 * 100, 0)::DECIMAL(12, 4) AS vat_percent
FROM single_deposits d
JOIN (SELECT period, 'MONTHLY' AS invoice_type FROM monthly_labels
      UNION ALL SELECT period, 'MID_MONTHLY' FROM mid_monthly_labels) USING (period)
LEFT JOIN latest_periods USING (period)
LEFT JOIN partners p ON p.partner_code = d.partner_code
WHERE earning_groups IN (SELECT lookup_key FROM classifier_lookups WHERE lookup = 'GL STRINGS')
GROUP BY ALL
