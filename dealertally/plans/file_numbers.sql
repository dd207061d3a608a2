-- uses: monthly_labels, mid_monthly_labels
WITH requests AS (
    SELECT run_id, run_timestamp,
           strftime(coalesce(m.month_start, w.month_start, DATE '2026-04-01'), '%m%Y') AS extract_month,
           unnest(if(m.period IS NULL, ['INVOICE'], ['INVOICE', 'DEALER_DETAILED_STATEMENT_PAYM_MMYYYY_<SEQ>.csv',
                                                     'DEALER_DETAILED_STATEMENT_PAYG_MMYYYY_<SEQ>.csv']))
               AS extract_name
    FROM (FROM run_triggers QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY run_timestamp NULLS LAST, period_name NULLS LAST) = 1)
    LEFT JOIN monthly_labels m ON m.period = trim(period_name, ' ')
    LEFT JOIN mid_monthly_labels w ON w.period = trim(period_name, ' ')
)
SELECT run_id, extract_name, extract_month,
       (row_number() OVER (PARTITION BY extract_name, extract_month ORDER BY run_timestamp NULLS LAST, run_id))::INT
           AS seq_num,
       replace(replace(extract_name, 'MMYYYY', extract_month), '<SEQ>', printf('%04d', seq_num)) AS file_name
FROM requests
