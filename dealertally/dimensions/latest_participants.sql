-- uses: partners
SELECT partner_code, payeeseq, lastname AS partner_name, genericattribute7 AS vat_location,
       genericattribute9 AS payable_ref, genericnumber1 AS vat_fraction,
       removedate = TIMESTAMPTZ '2200-01-01 00:00:00+00' AS is_live,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM participants) v
        WHERE v.genericattribute12 = p.genericattribute12) AS versions
FROM partners p
