-- uses: priced_candidates
WITH checked AS (
    SELECT *, if(prices IS NULL, 'Y', 'N') AS no_price,
           if(list_contains([b.reward_type FOR b IN prices], 'Device'), 'N', 'Y') AS no_device,
           if(list_contains([b.reward_type FOR b IN prices], 'Tariff'), 'N', 'Y') AS no_tariff
    FROM priced_candidates
)
SELECT * EXCLUDE (book, price_date, prices, no_price, no_device, no_tariff),
       CASE book WHEN 'CVH' THEN no_price WHEN 'CMH' THEN no_device ELSE 'N/A' END AS handset_partner_missing,
       if(book IN ('CVS', 'CMH', 'CMS'), no_tariff, 'N/A') AS tariff_partner_missing,
       if(book = 'CVH', no_price, tariff_partner_missing) AS tariff_missing,
       if(book = 'CVH', no_price, 'N/A') AS product_missing,
       if(book IN ('CMH', 'CMS'), no_tariff, 'N/A') AS tenure_missing,
       if(book = 'PAY', no_price, 'N/A') AS payg_partner_missing,
       payg_partner_missing AS payg_product_missing
FROM checked
