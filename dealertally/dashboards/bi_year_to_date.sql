-- uses: commission_summary_paym, commission_summary_payg
SELECT bus_service_type, lob_label, payment_month, period, partner_code, partner_name, volume, total_payment, vb_flag
FROM (FROM commission_summary_paym UNION ALL FROM commission_summary_payg)
