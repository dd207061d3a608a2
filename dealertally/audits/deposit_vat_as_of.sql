-- uses: single_deposits, partners, latest_periods
WITH billed AS (
    SELECT period, partner_code, startdate, sum(coalesce(deposit_amount, 0))::DECIMAL(28, 4) AS net_amount,
           coalesce(genericnumber1, 0)::DECIMAL(9, 6) AS latest_rate
    FROM single_deposits JOIN partners USING (partner_code) JOIN latest_periods USING (period)
    GROUP BY ALL
), rated AS (
    SELECT * EXCLUDE (startdate), (
        SELECT coalesce(genericnumber1, 0)::DECIMAL(9, 6) FROM participants
        WHERE 'IP_' || genericattribute12 = partner_code AND removedate = TIMESTAMPTZ '2200-01-01 00:00:00+00'
          AND effectivestartdate <= startdate AND startdate < effectiveenddate
        ORDER BY effectivestartdate DESC, payeeseq DESC LIMIT 1) AS period_rate
    FROM billed
)
SELECT *, round(net_amount * (latest_rate - period_rate), 2)::DECIMAL(28, 2) AS vat_difference FROM rated
