SELECT name AS period, periodseq, startdate, enddate
FROM pay_periods
QUALIFY row_number() OVER (PARTITION BY name ORDER BY removedate DESC, periodseq DESC) = 1
