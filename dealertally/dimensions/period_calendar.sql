-- uses: approval_subjects, monthly_labels, mid_monthly_labels
WITH labels(label) AS (
    SELECT period FROM deposits UNION SELECT name FROM pay_periods UNION SELECT period FROM approval_subjects
), spellings AS (
    SELECT upper(period) AS spelling, 'MONTHLY' AS kind, period, month_start, NULL AS week FROM monthly_labels
    UNION ALL
    SELECT unnest([period, document_code]), 'MID MONTHLY', period, month_start, week FROM mid_monthly_labels
)
SELECT label, kind, period AS period_name, month_start, upper(strftime(month_start, '%b%Y')) AS month_code,
       strftime(month_start, '%m%Y') AS month_number, week
FROM labels LEFT JOIN spellings ON spelling = upper(trim(label, ' '))
WHERE label IS NOT NULL
