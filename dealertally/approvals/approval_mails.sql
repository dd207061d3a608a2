-- uses: approval_subjects, period_calendar
SELECT source_file, mail_received_time, landed_ts AS first_landed_ts, period_name AS period, file_sequence
FROM approval_subjects LEFT JOIN period_calendar ON label = period
QUALIFY row_number() OVER (PARTITION BY source_file, mail_received_time ORDER BY landed_ts) = 1
