-- uses: approval_subjects, period_calendar
SELECT source_file, landed_ts, c.period_name AS period, mail_received_time, run_id, run_timestamp,
       (epoch_us(mail_received_time) - epoch_us(run_timestamp)) // 1000000 AS elapsed_seconds,
       CASE WHEN run_id IS NOT NULL THEN (
           SELECT count(DISTINCT calendar_date)::INT FROM holiday_calendar
           WHERE holidayflag = 'N' AND calendar_date > (run_timestamp AT TIME ZONE 'Europe/London')::DATE
             AND calendar_date <= (mail_received_time AT TIME ZONE 'Europe/London')::DATE) END AS working_days
FROM approval_subjects a
JOIN period_calendar c ON c.label = a.period AND c.period_name IS NOT NULL
LEFT JOIN run_triggers t ON trim(t.period_name, ' ') = c.period_name AND run_timestamp <= mail_received_time
WHERE mail_received_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_file, landed_ts ORDER BY run_timestamp DESC, run_id DESC) = 1
