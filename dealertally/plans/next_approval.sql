-- uses: approval_subjects, period_calendar
SELECT period_name AS period, source_file, file_sequence
FROM approval_subjects JOIN period_calendar ON label = period
WHERE run_period IS NOT NULL
ORDER BY mail_received_time DESC NULLS LAST, source_file DESC, landed_ts DESC LIMIT 1
