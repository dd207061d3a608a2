-- uses: lob_mapping
WITH recorded AS (
    SELECT name, genericattribute1 AS event, genericattribute4 AS lob,
           greatest(c.createdate, m.createdate) AS since, least(c.removedate, m.removedate) AS till
    FROM classifiers c JOIN category_classifiers m USING (classifierseq)
    WHERE upper(trim(tree_name, ' ')) = 'CREDIT MAPPINGS'
), matched AS (
    SELECT * FROM credits c,
        LATERAL (SELECT count(*) AS old_matches, min(lob) AS old_lob FROM recorded
                 WHERE event = c.event_type AND name = c.credit_type
                   AND since <= c.credit_generated_date AND c.credit_generated_date < till),
        LATERAL (SELECT count(*) AS new_matches, min(lob) AS new_lob FROM lob_mapping m
                 WHERE m.event_type = c.event_type AND m.credit_type = c.credit_type)
    WHERE credit_generated_date IS NOT NULL
)
SELECT period, partner_code, credit_type,
       CASE WHEN new_matches = 0 THEN 'UNMAPPED' WHEN old_matches = 0 THEN 'MAPPED' ELSE 'MOVED' END AS change,
       old_lob, new_lob, count(*) AS credit_count, sum(credit_amount)::DECIMAL(28, 4) AS credit_total
FROM matched
WHERE (old_matches > 0) <> (new_matches > 0) OR old_lob IS DISTINCT FROM new_lob
GROUP BY ALL
