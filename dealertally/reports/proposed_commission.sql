-- uses: incentive_trend, partners, latest_periods
SELECT partner_code, period, lastname AS partner_name, startdate AS period_start_date,
       enddate - 1 AS period_end_date, sum(COLUMNS('^(current_month|qtd|ytd|month_[123])$'))::DECIMAL(28, 4),
       if(sum(current_month) <> 0, 1, 0) AS invoice_count
FROM incentive_trend JOIN partners USING (partner_code) JOIN latest_periods USING (period)
GROUP BY ALL
