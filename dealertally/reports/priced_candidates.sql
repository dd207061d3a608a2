-- uses: exception_candidates
SELECT s.*, (
    SELECT list(b) FROM pricebook b
    WHERE b.mdlt_name = s.lookup_name AND b.partner_code = s.partner_code AND b.tariff_code = s.tariff_code
      AND b.effective_start_dt <= s.price_date AND s.price_date < b.effective_end_dt
      AND (s.book = 'PAY' OR b.commitment_type = s.commitment_type)
      AND CASE s.book
          WHEN 'CVH' THEN b.product_code = s.product_code AND b.source_attr = s.equipment_source
               AND b.reward_type = if(upper(s.equipment_source) = 'NETWORK', 'network_source', 'o_source')
          WHEN 'CVS' THEN b.reward_type = 'Tariff'
          WHEN 'CMH' THEN b.product_code = s.product_code AND b.tenure = s.tenure
          WHEN 'CMS' THEN b.tenure = s.tenure AND b.reward_type = 'Tariff'
          ELSE b.reward_type = 'ITU Y/N' AND s.event_type_id = upper(s.event_type_id)
               AND b.value = (s.event_type_id = 'ET_PAYG_ITU_SHIPMENT')::INT END
) AS prices
FROM (SELECT *, lookup_name[9:11] AS book, if(book = 'PAY', compensation_date, accounting_date) AS price_date
      FROM exception_candidates) s
