-- uses: payg_rebates, last_six_months
SELECT period, order_id, alternate_order_number, partner_code, site_name, compensation_date, pack_code, pack_desc,
       rrp_ex_vat, rebate_rate, enhanced_flag, rrp_ex_vat::DECIMAL(27, 4) - rebate_rate AS trade_price,
       rebate_rate::DOUBLE / nullif(rrp_ex_vat, 0)::DOUBLE * 100 AS rebate_percent, shipment_qty, gross_rrp_value,
       (shipment_qty * trade_price)::DECIMAL(28, 4) AS net_trade_value, rebate_value
FROM payg_rebates JOIN last_six_months USING (period)
