SELECT source_file, landed_ts, if(mail IS NULL, 'corrupt', 'ok') AS status,
       mail ->> 'mail_from' AS mail_from, mail ->> 'mail_subject' AS mail_subject,
       mail ->> 'mail_body' AS mail_body,
       try_cast(regexp_extract(mail ->> 'mail_received', '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[-+][\d:]+)$') AS TIMESTAMPTZ)
           AS mail_received_time
FROM (SELECT *, if(regexp_matches(content, '^\s*\{'), try_cast(content AS JSON), NULL) AS mail FROM approval_emails)
