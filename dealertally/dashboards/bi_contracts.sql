-- uses: contract_economics, last_six_months
SELECT period, period_start_date, period_end_date, lob, connection_dt, 21 AS week_in_year, partner_code,
       partner_name, connection_id, bill_to_cust_id, msisdn, tenure, product_group, product_desc, tariff_desc,
       tariff_price, addon_value, mrc, mrc_less_vat, tariff_mrc, addon_mrc, tariff_subsidy, addon_subsidy,
       promo_subsidy, total_subsidy, total_mrc_share, commission, nmrc, nmrc_inc_revshare
FROM contract_economics JOIN last_six_months USING (period)
