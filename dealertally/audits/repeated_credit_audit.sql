-- uses: sales, coded_credits, lob_mapping
WITH pairs AS (
    SELECT period, c.partner_code, content, coalesce(credit_amount, 0) AS amount,
           CASE WHEN v.copy > 1 THEN 'period' WHEN m.copy > 1 THEN 'mapping' WHEN s.copy > 1 THEN 'sale'
                WHEN c.copy > 1 THEN 'credit' END AS cause
    FROM (SELECT *, to_json(t)::VARCHAR AS content, row_number() OVER (PARTITION BY content) AS copy
          FROM (SELECT * EXCLUDE (feed) FROM coded_credits) t) c
    JOIN (SELECT *, row_number() OVER (PARTITION BY order_id, line_number, subline_number, event_type, period) AS copy
          FROM sales WHERE upper(trim(data_source, ' ')) IS DISTINCT FROM 'LEGACY') s
         USING (order_id, line_number, subline_number, event_type, period)
    JOIN (SELECT *, row_number() OVER (PARTITION BY event_type, credit_type) AS copy FROM lob_mapping) m
         USING (event_type, credit_type)
    LEFT JOIN (SELECT name, row_number() OVER (PARTITION BY name) AS copy FROM pay_periods) v ON name = period
    WHERE description_code <> 'VOLUME CNT'
      AND type_code NOT IN ('CT_PAYG_ITU', 'CT_PAYG_ITU_EXTRA', 'CT_PAYG_NONITU_TOPUP1_AMOUNT')
)
SELECT period, partner_code, count(DISTINCT content) FILTER (cause IS NOT NULL) AS repeated_credits,
       sum(if(cause IS NULL, amount, 0))::DECIMAL(28, 4) AS counted_once,
       sum(if(cause = 'credit', amount, 0))::DECIMAL(28, 4) AS from_repeated_credits,
       sum(if(cause = 'sale', amount, 0))::DECIMAL(28, 4) AS from_repeated_sales,
       sum(if(cause = 'mapping', amount, 0))::DECIMAL(28, 4) AS from_repeated_mappings,
       sum(if(cause = 'period', amount, 0))::DECIMAL(28, 4) AS from_repeated_periods,
       sum(amount)::DECIMAL(28, 4) AS reported
FROM pairs
GROUP BY period, partner_code
HAVING repeated_credits > 0
