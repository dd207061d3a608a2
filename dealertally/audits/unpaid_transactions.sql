-- uses: sales, coded_credits
SELECT order_id, line_number, subline_number, event_type AS event_type_id, period, s.partner_code,
       if(count(credit_type) = 0, 'NO_CREDIT', 'NOT_POSITIVE') AS reason, count(credit_type) AS credit_count,
       sum(credit_amount)::DECIMAL(28, 4) AS credit_total
FROM (
    SELECT DISTINCT order_id, line_number, subline_number, event_type, period, partner_code FROM sales
    WHERE upper(data_source) NOT IN ('LEGACY', 'BUSINESS PAID')
      AND regexp_full_match(upper(event_type), 'ET_(CONN_UPFR|BILL_INVO|TRUEUP|PAYG_NONITU|PAYG_(NON)?ITU_SHIPMENT)')
) s
LEFT JOIN (
    FROM coded_credits WHERE NOT regexp_full_match(upper(credit_type), 'CT_PAYG_(ITU|NONITU_TOPUP[12]?_AMOUNT)')
) USING (order_id, line_number, subline_number, event_type, period)
GROUP BY ALL
HAVING count(*) FILTER (credit_amount > 0) = 0
