-- uses: typed_details
WITH connections AS (
    SELECT period, period_start_date, period_end_date, order_id, connection_id, connection_dt, disconnection_dt,
           accounting_date, lob, 'IP_' || partner_code AS partner_code, partner_name, bill_to_cust_id,
           customer_type, msisdn, tenure, product_code, product_desc, product_group, tariff_desc, tariff_price,
           addon_value, discount_type, mrc, mrc_less_vat, triple_net, targeted_mrc, partner_margin, device_cost,
           max(credit_amount) FILTER ((is_tariff OR is_share) AND NOT is_addon) AS tariff_mrc,
           max(credit_amount) FILTER (is_addon AND device_credit <> 'ADDON_SUBSIDY') AS addon_mrc,
           max(credit_amount) FILTER (device_credit = 'SUBSIDY') AS tariff_subsidy,
           max(credit_amount) FILTER (device_credit = 'ADDON_SUBSIDY') AS addon_subsidy,
           max(credit_amount) FILTER (is_device) AS promo_subsidy
    FROM typed_details
    WHERE data_source IS NOT NULL AND upper(trim(bus_service_type, ' ')) = 'PAYM'
    GROUP BY ALL
)
SELECT *,
       if(tenure <> 0, list_sum([0, tariff_subsidy, addon_subsidy, promo_subsidy]), NULL)::DECIMAL(28, 4)
           AS total_subsidy,
       if(tenure <> 0, list_sum([0, tariff_mrc, addon_mrc]), NULL)::DECIMAL(28, 4) AS total_mrc_share,
       (total_subsidy + total_mrc_share)::DECIMAL(28, 4) AS commission,
       coalesce(try_cast(regexp_extract(mrc_less_vat, '^ *([-+]?[0-9.]+) *$', 1) AS DOUBLE), 0)
           - (total_subsidy * 1.09)::DOUBLE / tenure::DOUBLE AS nmrc,
       nmrc - total_mrc_share::DOUBLE / tenure::DOUBLE AS nmrc_inc_revshare
FROM connections
