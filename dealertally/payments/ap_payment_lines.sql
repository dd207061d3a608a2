-- uses: single_deposits, classifier_lookups
WITH branches AS (
    SELECT *, genericattribute7 AS vat_location FROM participants
    QUALIFY row_number() OVER (PARTITION BY genericattribute12, genericattribute7 IS NULL
                               ORDER BY removedate DESC, effectivestartdate DESC, payeeseq DESC) = 1
)
SELECT period, partner_code, userid, genericattribute12 || '200526' AS invoice_no, DATE '2026-05-20' AS invoice_date,
       trim(firstname, ' ') || trim(lastname, ' ') AS vendor_name, genericattribute9 AS payable_ref,
       genericattribute11 AS receivable_ref, vat_location, genericattribute6 AS vat_number,
       (sum(deposit_amount) OVER invoice)::DECIMAL(28, 4) AS invoice_amount,
       (dense_rank() OVER (invoice ORDER BY earning_groups NULLS LAST))::INT AS line_number,
       earning_groups, ga1_line_type_desc AS line_desc, deposit_amount AS line_amount,
       gl.gl_code, vat.vat_code, vat.vat_rate
FROM single_deposits
JOIN branches ON partner_code = 'IP_' || genericattribute12
LEFT JOIN classifier_lookups gl ON gl.lookup = 'GL STRINGS' AND gl.lookup_key = earning_groups
LEFT JOIN classifier_lookups vat
       ON vat.lookup = 'LOCATION' AND vat.lookup_key = vat_location AND vat.vat_code = gl.vat_code
WHERE period IS NOT NULL AND (vat_location IS NULL OR gl.lookup IS NOT NULL)
WINDOW invoice AS (PARTITION BY period, partner_code, vat_location)
