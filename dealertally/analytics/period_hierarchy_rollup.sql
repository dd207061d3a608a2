-- uses: single_deposits, latest_periods
WITH RECURSIVE nodes AS (
    SELECT * FROM pay_periods QUALIFY row_number() OVER (PARTITION BY periodseq ORDER BY removedate DESC) = 1
), climb AS (
    SELECT partner_code, coalesce(deposit_amount, 0) AS amount, periodseq, [periodseq] AS seen
    FROM single_deposits JOIN latest_periods USING (period)
    WHERE partner_code IS NOT NULL
    UNION ALL
    SELECT partner_code, amount, parentseq, seen || [parentseq]
    FROM climb JOIN nodes USING (periodseq)
    WHERE NOT list_contains(seen, parentseq)
)
SELECT partner_code, periodseq, name AS period_name, max(len(seen) - 1)::INT AS levels_below,
       count(*) AS deposit_count, sum(if(len(seen) = 1, amount, 0))::DECIMAL(28, 4) AS own_amount,
       sum(amount)::DECIMAL(28, 4) AS amount
FROM climb JOIN nodes USING (periodseq)
GROUP BY ALL
