SELECT strftime(m, '%B %Y M') AS period, m::DATE AS month_start, upper(strftime(m, '%b%Y')) AS document_code
FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 MONTH) months(m)
