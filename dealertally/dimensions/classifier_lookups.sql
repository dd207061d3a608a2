WITH keyed AS (
    SELECT 'GL STRINGS' AS lookup, genericattribute1 AS lookup_key, * FROM classifiers
    UNION ALL SELECT 'LOCATION', genericattribute1, * FROM classifiers
    UNION ALL SELECT 'CREDIT MAPPINGS', genericattribute3, * FROM classifiers
), newest AS (
    SELECT * FROM keyed WHERE lookup_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lookup, lookup_key ORDER BY removedate DESC, effectivestartdate DESC, classifierseq DESC) = 1
), membership AS (
    SELECT classifierseq, upper(trim(tree_name, ' ')) AS lookup FROM category_classifiers
    QUALIFY row_number() OVER (
        PARTITION BY classifierseq ORDER BY removedate DESC, categoryclassifiersseq DESC) = 1
)
SELECT lookup, lookup_key, classifierseq, name,
       CASE WHEN lookup <> 'CREDIT MAPPINGS' THEN genericattribute4 END AS gl_code,
       CASE WHEN lookup <> 'CREDIT MAPPINGS' THEN genericnumber1 END AS vat_rate,
       CASE WHEN lookup <> 'CREDIT MAPPINGS' THEN genericnumber2 END AS vat_code
FROM newest JOIN membership USING (classifierseq, lookup)
