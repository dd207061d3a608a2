-- uses: lob_mapping, single_deposits
WITH entries AS (
    SELECT period, partner_code,
           (SELECT min(earning_group) FROM lob_mapping m
            WHERE m.event_type = c.event_type AND m.credit_type = c.credit_type) AS earning_group,
           coalesce(credit_amount, 0) AS credit, NULL AS deposit
    FROM (SELECT DISTINCT * EXCLUDE (feed) FROM credits) c
    UNION ALL
    SELECT period, partner_code, earning_groups, NULL, coalesce(deposit_amount, 0) FROM single_deposits
)
SELECT period, partner_code, earning_group, sum(credit)::DECIMAL(28, 4) AS credited,
       sum(deposit)::DECIMAL(28, 4) AS deposited, sum(coalesce(deposit, -credit))::DECIMAL(28, 4) AS difference,
       CASE WHEN deposited IS NULL THEN 'NO_DEPOSIT' WHEN credited IS NULL THEN 'NO_CREDIT'
            WHEN abs(difference) < 0.01 THEN 'AGREED' ELSE 'DIFFERENT' END AS status
FROM entries
WHERE period IS NOT NULL AND partner_code IS NOT NULL AND earning_group IS NOT NULL
GROUP BY period, partner_code, earning_group
