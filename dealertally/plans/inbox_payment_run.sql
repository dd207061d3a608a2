-- uses: approval_mails, payment_file_totals
WITH taken AS (
    FROM approval_mails WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY mail_received_time DESC NULLS LAST) = 1
), payers AS (
    FROM taken JOIN payment_file_totals USING (period)
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY mail_received_time DESC NULLS LAST, source_file DESC) = 1
), runs AS (
    SELECT source_file, first_landed_ts, file_records, paid_amount,
           row_number() OVER (ORDER BY mail_received_time DESC NULLS LAST, source_file DESC) AS turn
    FROM payers
)
SELECT source_file, mail_received_time, first_landed_ts, period, file_sequence,
       if(source_file IN (SELECT source_file FROM taken), 'Y', 'N') AS processed,
       printf('%06d', turn) AS payment_run_number, file_records, paid_amount
FROM approval_mails LEFT JOIN runs USING (source_file, first_landed_ts)
