-- uses: dealer_details, monthly_labels
SELECT period, lob, (row_number() OVER (league ORDER BY commission DESC, partner_code))::INT AS place,
       partner_code, commission, commission::DOUBLE / nullif(sum(commission) OVER league, 0)::DOUBLE AS share
FROM (
    SELECT period, lob, partner_code, sum(coalesce(credit_amount, 0))::DECIMAL(28, 4) AS commission
    FROM dealer_details JOIN monthly_labels USING (period)
    WHERE lob IS NOT NULL AND partner_code IS NOT NULL
    GROUP BY ALL
)
WINDOW league AS (PARTITION BY period, lob)
QUALIFY place <= 10
