-- uses: dealer_details
SELECT ['PLD', 'PL', 'PD', 'P', 'LD', 'L', 'D', 'ALL'][grouping(period, lob, partner_code) + 1] AS grain,
       period, lob, partner_code,
       coalesce(sum(credit_amount) FILTER (credit_amount > 0), 0)::DECIMAL(28, 4) AS earned,
       coalesce(sum(credit_amount) FILTER (credit_amount < 0), 0)::DECIMAL(28, 4) AS clawed_back,
       coalesce(sum(credit_amount), 0)::DECIMAL(28, 4) AS net,
       count(DISTINCT (order_id, line_number, subline_number, event_type, period)) AS transactions
FROM dealer_details
GROUP BY CUBE (period, lob, partner_code)
HAVING count(*) > 0
