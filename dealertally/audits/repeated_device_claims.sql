-- uses: sales
SELECT imei, count(DISTINCT (order_id, line_number)) AS claim_count, count(DISTINCT partner_code) AS partner_count,
       min(accounting_date) AS first_date, max(accounting_date) AS last_date
FROM (SELECT *, trim(unnest([imei1, imei2]), ' ') AS imei FROM sales WHERE event_code = 'ET_CONN_UPFR')
WHERE regexp_full_match(imei, '[0-9]{15}') AND imei <> repeat('0', 15)
GROUP BY imei
HAVING claim_count >= 2
