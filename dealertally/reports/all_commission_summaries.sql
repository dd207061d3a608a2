-- uses: dealer_statement, all_volume_bonuses
SELECT period, period_start_date, strftime(period_end_date + INTERVAL 1 MONTH, '%B %Y') AS payment_month,
       bus_service_type,
       CASE WHEN disconnection_dt IS NOT NULL AND event_type <> 'Trueup' THEN reason_code
            WHEN event_type = 'Addon' AND lob LIKE '%A' THEN lob || ' - Acquisition'
            WHEN event_type = 'Addon' AND lob LIKE '%U' THEN lob || ' - Upgrade'
            ELSE coalesce(lob || ' - ', '') || event_type END AS lob_label,
       partner_code, partner_name, count(*) AS volume,
       sum(COLUMNS('^(tariff|promotion|mrc.*|addon.*|advance|usim|misc|volume|tactical)_bonus$'))::DECIMAL(28, 4),
       sum(total_payment)::DECIMAL(28, 4) AS total_payment
FROM dealer_statement
WHERE data_source NOT IN ('Legacy', 'Business Paid') AND period IN (SELECT name FROM pay_periods)
  AND bus_service_type IN ('PAYM', 'PAYG')
GROUP BY ALL
UNION ALL BY NAME
SELECT period, period_start_date, payment_month, unnest(['PAYM', 'PAYG']) AS bus_service_type, lob_label,
       partner_code, partner_name, amount AS volume_bonus, amount AS total_payment, 'Volume Bonus' AS vb_flag
FROM all_volume_bonuses
