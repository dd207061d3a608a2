-- uses: dealer_summary, last_six_months
SELECT service, period, period_start_date, period_end_date, partner_code, partner_name, commitment_type,
       tariff_desc, product_desc, quantity, subtotal_total, subtotal_unit, tariff_total, tariff_unit,
       promotion_total AS device_total, promotion_unit AS device_unit, addon_total, addon_unit,
       usim_total, usim_unit, advance_total, advance_unit, manual_total AS other_total, manual_unit AS other_unit,
       if(service = 'PAYG', COLUMNS('^(topup|revshare|rebate)_.*'), NULL)
FROM (SELECT *, upper(trim(bus_service_type, ' ')) AS service FROM dealer_summary) JOIN last_six_months USING (period)
WHERE service IN ('PAYM', 'PAYG')
