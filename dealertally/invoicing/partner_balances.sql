-- uses: invoice_totals, latest_periods, monthly_labels, mid_monthly_labels
WITH RECURSIVE queue AS (
    SELECT account_no, period, gross_total,
           row_number() OVER (PARTITION BY account_no
                              ORDER BY coalesce(enddate - 1, last_day(month_start)), invoice_type, period) AS turn
    FROM invoice_totals
    JOIN (FROM monthly_labels UNION ALL BY NAME FROM mid_monthly_labels) USING (period)
    LEFT JOIN latest_periods USING (period)
), carried AS (
    SELECT DISTINCT account_no, 0::BIGINT AS turn, 0::DECIMAL(28, 2) AS balance FROM queue
    UNION ALL
    SELECT q.account_no, q.turn, least(balance, 0) + gross_total
    FROM carried c JOIN queue q ON q.account_no = c.account_no AND q.turn = c.turn + 1
)
SELECT account_no, period, gross_total, greatest(balance, 0) AS payable, greatest(-balance, 0) AS owed_by_partner
FROM queue JOIN carried USING (account_no, turn)
