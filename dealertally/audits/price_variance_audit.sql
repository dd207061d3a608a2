-- uses: priced_candidates, coded_credits
WITH bonuses AS (
    SELECT *, [b FOR b IN prices IF book <> 'CMH' OR b.reward_type = 'Device'] AS bonus_prices
    FROM priced_candidates
    WHERE upper(event_type_id) = 'ET_CONN_UPFR' AND lookup_name IS NOT NULL
), compared AS (
    SELECT period, order_id, line_number, subline_number, partner_code, lookup_name, tariff_code, accounting_date,
           coalesce(len(bonus_prices), 0) AS price_rows,
           list_max([(b.effective_start_dt, b.value IS NOT NULL, b.value) FOR b IN bonus_prices])[3] AS book_value,
           (SELECT coalesce(sum(credit_amount), 0)::DECIMAL(28, 4) FROM coded_credits c
            WHERE c.order_id = s.order_id AND c.line = s.line_number AND c.subline = s.subline_number
              AND c.event_type = s.event_type_id AND c.period = s.period
              AND ends_with(type_code,
                            CASE book WHEN 'CVH' THEN '_HANDSET' WHEN 'CMH' THEN '_DEVICE' ELSE '_TARIFF' END)
           ) AS paid
    FROM bonuses s
)
SELECT *, (paid - book_value)::DECIMAL(28, 4) AS variance,
       coalesce(['UNDERPAID', 'AGREED', 'OVERPAID'][sign(paid - book_value) + 2], 'NO_PRICE') AS status
FROM compared
