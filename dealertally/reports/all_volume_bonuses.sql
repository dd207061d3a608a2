-- uses: partners, latest_periods
SELECT * FROM (
    SELECT period, startdate AS period_start_date, strftime(enddate + INTERVAL 1 MONTH, '%B %Y') AS payment_month,
           ga1_line_type_desc AS lob_label, partner_code, lastname AS partner_name, deposit_amount,
           (SELECT count(*) FROM incentives i
            WHERE i.feed = 'PAYG' AND i.partner_code = d.partner_code AND incentive_amount <> 0
              AND contains(upper(incentive_output_name), 'VOLUME_ADJUSTMENT_BP')) AS matches
    FROM deposits d JOIN latest_periods USING (period) JOIN partners USING (partner_code)
    WHERE feed = 'PAYG'
), LATERAL (SELECT (deposit_amount::DECIMAL(28, 4) * matches)::DECIMAL(28, 4) AS amount)
WHERE matches > 0
