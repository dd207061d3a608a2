WITH snapshots AS (
    SELECT side, genericattribute12 AS partner_id, lastname,
           [lastname, genericattribute1, genericattribute6, genericattribute7, genericattribute9, genericattribute10]
               AS details
    FROM (SELECT *, unnest(['old', 'new']) AS side,
                 unnest([TIMESTAMPTZ '2025-07-01 00:00:00+00', TIMESTAMPTZ '2026-05-20 00:00:00+00']) AS taken
          FROM participants)
    WHERE createdate <= taken AND taken < removedate AND genericattribute12 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, genericattribute12 ORDER BY effectivestartdate DESC, payeeseq DESC, removedate DESC) = 1
), paired AS (
    SELECT partner_id, a.details AS old_details, b.details AS new_details
    FROM (FROM snapshots WHERE side = 'old') a FULL JOIN (FROM snapshots WHERE side = 'new') b USING (partner_id)
)
SELECT partner_id, 'partner' AS attribute, if(old_details IS NULL, 'ADDED', 'REMOVED') AS change,
       old_details[1] AS old_value, new_details[1] AS new_value
FROM paired WHERE old_details IS NULL OR new_details IS NULL
UNION ALL
SELECT * FROM (
    SELECT partner_id, unnest(['lastname', 'address1', 'vat_number', 'vat_location', 'payable_ref', 'payment_terms']),
           'CHANGED', unnest(old_details) AS old_value, unnest(new_details) AS new_value
    FROM paired WHERE old_details IS NOT NULL AND new_details IS NOT NULL
) WHERE old_value IS DISTINCT FROM new_value
