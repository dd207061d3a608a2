-- uses: approval_inbox_read
WITH split AS (
    SELECT *, regexp_extract(mail_subject, 'Commission Payment File Generation\s+(.*)', 1, 'is') AS rest,
           regexp_extract(rest, '^[0-9/-]+\s+(\S.*?)\s+([0-9]+)\s*$', ['period', 'number'], 's') AS tail
    FROM approval_inbox_read
    WHERE NOT regexp_matches(trim(mail_subject, ' '), '^(re|fw|fwd)\s*:', 'i')
)
SELECT source_file, landed_ts, mail_received_time, mail_subject,
       coalesce(try_strptime(regexp_extract(rest, '^(\d{4}.\d\d.\d\d)(\D|$)', 1), ['%Y-%m-%d', '%Y/%m/%d']),
                try_strptime(regexp_extract(rest, '^(\d\d.\d\d.\d{4})(\D|$)', 1), ['%d-%m-%Y', '%d/%m/%Y']))::DATE
           AS file_date,
       tail.period AS period, tail.number AS file_sequence,
       CASE upper(tail.period[-1]) WHEN '' THEN NULL WHEN 'M' THEN 'MONTHLY' ELSE 'MID MONTHLY' END AS run_period
FROM split
