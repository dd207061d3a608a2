SELECT upper(strftime(m, '%b%y')) || week AS period, m::DATE AS month_start,
       upper(strftime(m, '%b%Y')) || week AS document_code, week
FROM (SELECT m, unnest(['A', 'B', 'C', 'D', 'E']) AS week
      FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 MONTH) months(m))
