-- uses: ap_payment_file
SELECT period, count(*) AS file_records, sum(line_amount)::DECIMAL(28, 4) AS paid_amount
FROM ap_payment_file GROUP BY period
