SELECT 'IP_' || genericattribute12 AS partner_code, *
FROM participants
WHERE genericattribute12 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY genericattribute12 ORDER BY removedate DESC, effectivestartdate DESC, payeeseq DESC) = 1
