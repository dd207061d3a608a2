SELECT day::DATE AS snapshot_date, classifierid, name AS credit_type, genericattribute1 AS event_type,
       genericattribute2 AS earning_code, genericattribute3 AS earning_group, genericattribute4 AS lob,
       genericattribute5 AS bus_service_type, genericattribute6 AS business_type,
       genericattribute7 AS business_event, effectivestartdate, effectiveenddate
FROM (SELECT day, day AT TIME ZONE 'UTC' AS midnight
      FROM generate_series(TIMESTAMP '2025-12-20', TIMESTAMP '2026-05-20', INTERVAL 1 DAY) days(day))
JOIN classifiers c ON c.createdate <= midnight AND midnight < c.removedate
JOIN category_classifiers m
  ON m.classifierseq = c.classifierseq AND m.createdate <= midnight AND midnight < m.removedate
WHERE upper(trim(tree_name, ' ')) = 'CREDIT MAPPINGS'
