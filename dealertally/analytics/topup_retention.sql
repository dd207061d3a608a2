-- uses: sales
WITH topups AS (
    SELECT trim(iccid, ' ') AS sim, coalesce(value, 0) AS spent, date_trunc('month', disconnection_dt) AS month,
           date_trunc('month', min(accounting_date) OVER (PARTITION BY trim(iccid, ' ')))::DATE AS cohort_month
    FROM (SELECT DISTINCT * EXCLUDE (feed) FROM sales)
    WHERE event_code = 'ET_PAYG_NONITU' AND trim(iccid, ' ') <> ''
      AND accounting_date IS NOT NULL AND disconnection_dt IS NOT NULL
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_no, count(DISTINCT sim) AS active_sims,
           sum(spent)::DECIMAL(28, 4) AS topup_total
    FROM topups GROUP BY ALL
)
SELECT cohort_month, month_no, cohort_size, active_sims, active_sims::DOUBLE / cohort_size AS retention, topup_total,
       (sum(topup_total) OVER (PARTITION BY cohort_month ORDER BY month_no))::DECIMAL(28, 4) AS cumulative_total
FROM months
JOIN (SELECT cohort_month, count(DISTINCT sim) AS cohort_size FROM topups GROUP BY ALL) USING (cohort_month)
