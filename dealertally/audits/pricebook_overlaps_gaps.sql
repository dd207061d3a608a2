WITH prices AS (
    SELECT struct_pack(mdlt_name, partner_code, product_code, tariff_code, tenure, reward_type, commitment_type,
                       source_attr) AS offer,
           dense_rank() OVER (ORDER BY offer) AS offer_no, effective_start_dt AS starts, effective_end_dt AS ends
    FROM (SELECT DISTINCT * FROM pricebook)
    WHERE effective_start_dt < effective_end_dt
), turning_days AS (
    SELECT offer_no, any_value(offer) AS offer, day, least(count(*) FILTER (starts <= day AND day < ends), 2) AS covered
    FROM (SELECT DISTINCT offer_no, unnest([starts, ends]) AS day FROM prices) JOIN prices USING (offer_no)
    GROUP BY offer_no, day
    HAVING covered <> least(count(*) FILTER (starts < day AND day <= ends), 2)
)
SELECT offer.*, day AS from_date, lead(day) OVER (PARTITION BY offer_no ORDER BY day) AS to_date,
       if(covered = 0, 'GAP', 'OVERLAP') AS issue, (to_date - from_date)::INT AS days
FROM turning_days
QUALIFY covered <> 1 AND to_date IS NOT NULL
