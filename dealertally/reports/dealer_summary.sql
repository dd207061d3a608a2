-- uses: typed_details
WITH totals AS (
    SELECT period, period_start_date, period_end_date, partner_code, partner_name, product_code, product_desc,
           tariff_code, tariff_desc, commitment_type, bus_service_type,
           count(DISTINCT (order_id, line_number, subline_number, event_type)) AS quantity,
           sum(credit_amount)::DECIMAL(28, 4) AS subtotal_total,
           sum(if((is_tariff OR is_share OR t GLOB 'CT*SUBSIDY*') AND NOT is_addon, credit_amount, 0))
               ::DECIMAL(28, 4) AS tariff_total,
           sum(if(is_device OR is_renewal, credit_amount, 0))::DECIMAL(28, 4) AS promotion_total,
           sum(if(is_addon, credit_amount, 0))::DECIMAL(28, 4) AS addon_total,
           sum(if(t GLOB 'CT*USIM*', credit_amount, 0))::DECIMAL(28, 4) AS usim_total,
           sum(if(is_advance, credit_amount, 0))::DECIMAL(28, 4) AS advance_total,
           sum(if(t GLOB 'CT_VOLUME_ADJ*', credit_amount, 0))::DECIMAL(28, 4) AS volume_total,
           sum(if(is_manual, credit_amount, 0))::DECIMAL(28, 4) AS manual_total,
           sum(if(t = 'CT_PAYG_NONITU_TOPUP1', credit_amount, 0))::DECIMAL(28, 4) AS topup_total,
           sum(if(t = 'CT_PAYG_NONITU_REVSHARE', credit_amount, 0))::DECIMAL(28, 4) AS revshare_total,
           sum(if(is_rebate, credit_amount, 0))::DECIMAL(28, 4) AS rebate_total
    FROM typed_details
    WHERE data_source IS NOT NULL
    GROUP BY ALL
)
SELECT period, period_start_date, period_end_date, partner_code, partner_name, product_code, product_desc,
       tariff_code, tariff_desc, commitment_type, bus_service_type,
       CASE upper(trim(commitment_type, ' '))
           WHEN 'NEW CONTRACT' THEN 'Connection' WHEN 'UPGRADE' THEN 'Upgrades' END AS connection_type,
       quantity,
       subtotal_total, subtotal_total::DOUBLE / quantity AS subtotal_unit,
       tariff_total, tariff_total::DOUBLE / quantity AS tariff_unit,
       promotion_total, promotion_total::DOUBLE / quantity AS promotion_unit,
       addon_total, addon_total::DOUBLE / quantity AS addon_unit,
       usim_total, usim_total::DOUBLE / quantity AS usim_unit,
       advance_total, advance_total::DOUBLE / quantity AS advance_unit,
       volume_total, volume_total::DOUBLE / quantity AS volume_unit,
       manual_total, manual_total::DOUBLE / quantity AS manual_unit,
       topup_total, topup_total::DOUBLE / quantity AS topup_unit,
       revshare_total, revshare_total::DOUBLE / quantity AS revshare_unit,
       rebate_total, rebate_total::DOUBLE / quantity AS rebate_unit
FROM totals
