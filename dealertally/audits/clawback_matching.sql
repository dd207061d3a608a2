-- uses: sales, coded_credits
WITH amounts AS (
    SELECT order_id, line_number, upper(trim(event_type, ' ')) AS event_code, sum(credit_amount) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (feed) FROM coded_credits)
    WHERE description_code <> 'VOLUME CNT'
    GROUP BY ALL
), traced AS (
    SELECT b.order_id, b.line_number, b.compensation_date AS clawback_date, max(c.compensation_date) AS connection_date
    FROM sales b
    LEFT JOIN sales c ON c.event_code = 'ET_CONN_UPFR' AND c.order_id = b.order_id
                     AND c.line_number = b.line_number AND c.compensation_date <= b.compensation_date
    WHERE b.event_code = 'ET_CONN_UPFR_BACK' AND b.line_number IS NOT NULL AND b.compensation_date IS NOT NULL
    GROUP BY ALL
)
SELECT traced.*, (clawback_date - connection_date)::INT AS days_to_clawback,
       coalesce(earned.amount, 0)::DECIMAL(28, 4) AS paid, coalesce(-lost.amount, 0)::DECIMAL(28, 4) AS recovered,
       (paid - recovered)::DECIMAL(28, 4) AS outstanding
FROM traced
LEFT JOIN (FROM amounts WHERE event_code = 'ET_CONN_UPFR') earned USING (order_id, line_number)
LEFT JOIN (FROM amounts WHERE event_code = 'ET_CONN_UPFR_BACK') lost USING (order_id, line_number)
