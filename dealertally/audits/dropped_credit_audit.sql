-- uses: sales, coded_credits, lob_mapping
WITH matched AS (
    SELECT c.*, (
        SELECT list(DISTINCT coalesce(upper(trim(data_source, ' ')), '')) FROM sales s
        WHERE s.order_id = c.order_id AND s.line_number = c.line AND s.subline_number = c.subline
          AND s.event_type = c.event_type AND s.period = c.period) AS sources,
        EXISTS (FROM lob_mapping m WHERE m.event_type = c.event_type AND m.credit_type = c.credit_type) AS is_mapped
    FROM coded_credits c
)
SELECT period, feed,
       CASE WHEN description_code = 'VOLUME CNT'
              OR type_code IN ('CT_PAYG_ITU', 'CT_PAYG_ITU_EXTRA', 'CT_PAYG_NONITU_TOPUP1_AMOUNT') THEN 'TRACKING'
            WHEN sources IS NULL THEN 'NO_SALE' WHEN sources = ['LEGACY'] THEN 'LEGACY'
            WHEN is_mapped THEN 'REPORTED' ELSE 'UNMAPPED' END AS outcome,
       count(*) AS credit_count, sum(credit_amount)::DECIMAL(28, 4) AS credit_total
FROM matched
GROUP BY ALL
