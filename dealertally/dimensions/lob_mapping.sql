SELECT classifierid, name AS credit_type, genericattribute1 AS event_type, genericattribute2 AS earning_code,
       genericattribute3 AS earning_group, genericattribute4 AS lob, genericattribute5 AS bus_service_type,
       genericattribute6 AS business_type, genericattribute7 AS business_event,
       effectivestartdate, effectiveenddate
FROM classifiers c JOIN category_classifiers m USING (classifierseq)
WHERE upper(trim(tree_name, ' ')) = 'CREDIT MAPPINGS'
  AND c.removedate = TIMESTAMPTZ '2200-01-01 00:00:00+00'
  AND m.removedate = TIMESTAMPTZ '2200-01-01 00:00:00+00'
